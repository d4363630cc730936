"""Where to send cargo whose intake must stop: the nearest other site that holds it at low risk.

The sites that store a cargo on a day are dealt to one task by cargo and day, each site once.  The task
halves the open ones again and again into boxes and looks only into boxes that may hold the nearest, so no
site is compared with all others.  It holds the sites of one cargo and day at a time, about 50 bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import risk

EARTH_RADIUS_KM = 6371.0088
#: Sites in a box that is not halved further, and places searched for at once.
BOX, BATCH = 16, 4096
#: A little over a millimetre, in earth radii: distances this close may be equal.
CLOSE = 2e-10

CARGO_DAY = ["forecast_date", "cargo_type_id"]
SITE_DAY = ["location_id", *CARGO_DAY]
FOUND = "location_id long, forecast_date date, cargo_type_id long, warehouses long, divert_location_id long, distance_km double"


def site_levels(forecasts: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """Per site, date and cargo stored there, the highest risk score and the number of warehouses.

    All warehouses of a site share its forecast, so a cargo is graded once for all of them.  A score never
    falls as a measure rises, so a day's highest measures give its highest score.
    """
    measures = ["temp_max_f", "humidity_avg_pct"]
    stored = pairs.groupBy("location_id", "cargo_type_id").agg(F.countDistinct("warehouse_id").alias("warehouses"))
    limits = cargo_now.select("cargo_type_id", F.col("temp_max_f").alias("_cargo_temp"), F.col("humidity_max_pct").alias("_cargo_hum"))
    by_site = forecasts.select("location_id", "forecast_date", *measures).repartition("location_id")  # serves the join too
    days = by_site.groupBy("location_id", "forecast_date").agg(*[F.max(c).alias(c) for c in measures])
    score = F.greatest(risk.score_exceedance("temp_max_f", "_cargo_temp"), risk.score_exceedance("humidity_avg_pct", "_cargo_hum"))
    return days.join(stored.join(limits, "cargo_type_id"), "location_id").select(*SITE_DAY, score.alias("score"), "warehouses")


def _on_sphere(places: np.ndarray) -> np.ndarray:
    lat, lon = places.real, places.imag
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    half = np.sin((a.real - b.real) / 2) ** 2 + np.cos(a.real) * np.cos(b.real) * np.sin((a.imag - b.imag) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def _boxes(points: np.ndarray) -> list[np.ndarray]:
    """Point numbers by box, for boxes halved across their widest side until they hold ``BOX`` points.

    Some points are taken twice, so that all boxes of a level hold equally many.
    """
    size = BOX
    while size < len(points):
        size *= 2
    levels = [np.resize(np.arange(len(points)), (1, size))]
    while (held := levels[-1]).shape[1] > BOX:
        inside = points[held]
        widest = np.ptp(inside, axis=1).argmax(axis=1)[:, None, None]
        order = np.take_along_axis(inside, widest, axis=2)[:, :, 0].argsort(axis=1)
        levels.append(np.take_along_axis(held, order, axis=1).reshape(2 * len(held), -1))
    return levels


def nearest_places(asked: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of asked places and of those nearest to them, all that are equally near to a millimetre.

    Places are latitude + i longitude, in radians.  An asked place that is not a number finds nothing.
    """
    points, found = _on_sphere(places), []
    levels = _boxes(points)
    sides = [(points[held].min(axis=1), points[held].max(axis=1), points[held[:, held.shape[1] // 2]]) for held in levels]
    for start in range(0, len(asked), BATCH):
        spots = _on_sphere(asked[start : start + BATCH])
        who, box, reach = np.arange(len(spots)), np.zeros(len(spots), int), np.full(len(spots), np.inf)
        for level, (low, high, middle) in enumerate(sides):
            if level:
                who, box = np.repeat(who, 2), np.stack([2 * box, 2 * box + 1], axis=1).ravel()
            spot = spots[who]
            np.minimum.at(reach, who, np.linalg.norm(spot - middle[box], axis=1))  # the nearest lies no farther
            gap = np.linalg.norm(np.maximum(np.maximum(low[box] - spot, spot - high[box]), 0), axis=1)
            near = gap <= reach[who] + CLOSE
            who, box = who[near], box[near]
        held = levels[-1][box]
        far = np.linalg.norm(spots[who][:, None] - points[held], axis=2)
        np.minimum.at(reach, who, far.min(axis=1))
        row, column = np.nonzero(far <= reach[who][:, None] + CLOSE)
        found.append((start + who[row], held[row, column]))
    return tuple(np.concatenate(part) for part in zip(*found))


def send_away(sites: pa.Table) -> pa.Table:
    """The closed sites of one cargo and date, each with the nearest open one; open sites have no ``warehouses``.

    Distances that agree to a millimetre are equal, and the lowest ``location_id`` wins.
    """
    closed = sites.filter(pc.is_valid(sites["warehouses"]))
    open_ = sites.filter(pc.is_null(sites["warehouses"])).sort_by("location_id")
    place = lambda rows: rows["lat"].to_numpy() + 1j * rows["lon"].to_numpy()
    asked, asked_by = np.unique(place(closed), return_inverse=True)
    places, first = np.unique(place(open_), return_index=True)  # the lowest id at each place
    target, distance = np.zeros(len(asked), int), np.full(len(asked), np.nan)
    if len(asked) and len(places):
        who, near = nearest_places(asked, places)
        ids, km = open_["location_id"].to_numpy()[first[near]], _distance_km(asked[who], places[near])
        order = np.lexsort((ids, np.round(km, 6), who))
        who, best = np.unique(who[order], return_index=True)
        target[who], distance[who] = ids[order][best], km[order][best]
    none = np.isnan(distance)[asked_by]
    return closed.select([*SITE_DAY, "warehouses"]).append_column(
        "divert_location_id", pa.array(target[asked_by], pa.int64(), mask=none)
    ).append_column("distance_km", pa.array(distance[asked_by], pa.float64(), mask=none))


def diversion_sites(forecasts: DataFrame, pairs: DataFrame, cargo_now: DataFrame, locations_now: DataFrame) -> DataFrame:
    """Each site, date and cargo at Very High, with the nearest other site where that cargo is at Low.

    ``warehouses`` counts those at the site that store the cargo.  Without such a site, or without the
    site's own coordinates, ``divert_location_id`` and ``distance_km`` are null.
    """
    closed = F.col("score") == risk.LEVELS.index(risk.VERY_HIGH)
    open_ = (F.col("score") == risk.LEVELS.index(risk.LOW)) & F.expr("forecast_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    levels = site_levels(forecasts, pairs, cargo_now).join(locations_now.select("location_id", "latitude", "longitude"), "location_id", "left")
    dealt = (
        levels.where(closed | open_)
        .select(*SITE_DAY, F.when(closed, F.col("warehouses")).alias("warehouses"), "latitude", "longitude")
        .repartition(*CARGO_DAY)  # decimals take less room in the shuffle than radians
    )
    radians = [F.radians(F.col(c).cast("double")).alias(name) for c, name in [("latitude", "lat"), ("longitude", "lon")]]
    return dealt.select(*SITE_DAY, "warehouses", *radians).groupBy(*CARGO_DAY).applyInArrow(send_away, FOUND)
