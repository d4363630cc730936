"""Loads that go on where the daily load would halt: place by place, or without the rows that fail a check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import ingest, quarantine
from frostline.operators.loading import DAY
from frostline.plans import loads
from frostline.plans.model import Model
from frostline.sources import schemas
from frostline.sources.files import attach_location
from frostline.sources.tables import Tables, TableStore, shared_work_dir

log = logging.getLogger(__name__)

UNPLACED = "unplaced_responses"


def load_places(
    store: TableStore,
    responses: DataFrame,
    locations_now: DataFrame,
    warehouses_now: DataFrame,
    cargo_now: DataFrame,
    bridge: DataFrame,
) -> DataFrame:
    """Load landed responses by the place they name; one report row per (city, state), nulls included.

    Each place's rows take the id of the site found for it.  A place that no stored
    site matches fails alone: its responses are set aside and nothing of it is stored.
    All other places load together, in one write per table.  A second run adds nothing.
    """
    shared_work_dir(store.spark)
    places = ingest.resolve_places(responses, locations_now).drop("matches").checkpoint()
    placed = attach_location(responses, places)
    unplaced = store.replace(UNPLACED, placed.where("location_id is null"))
    if unknown := places.where("location_id is null").count():
        log.critical("places: %d match no stored site; their responses are set aside", unknown)

    batch = store.replace(loads.BATCH, ingest.forecast_batch(placed.where("location_id is not null")))
    loads.add_placeholder_codes(store, batch)
    written, _, _ = loads.append_forecasts(store, batch)
    graded = loads.append_assessments(store, warehouses_now, cargo_now, bridge, days=batch)

    named = unplaced.select("city", "state", "seq").unionByName(placed.where("location_id is not null").select("city", "state", "seq"))
    counted = named.distinct().groupBy(F.col("city").alias("_city"), F.col("state").alias("_state")).agg(F.count("seq").alias("responses"))
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("state").eqNullSafe(F.col("_state"))
    of_site = lambda rows, name: rows.groupBy("location_id").agg(F.count(F.lit(1)).alias(name))
    report = places.join(counted, same)
    for rows, name in [(batch, "kept"), (written, "inserted"), (graded, "new_assessments")]:
        report = report.join(of_site(rows, name), "location_id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long"))
    return report.select(
        "city",
        "state",
        "location_id",
        F.when(F.col("location_id").isNull(), "failed").otherwise("loaded").alias("load_status"),
        "responses",
        count("inserted").alias("inserted"),
        (count("kept") - count("inserted")).alias("skipped"),
        count("new_assessments").alias("new_assessments"),
    )


def _set_aside(store: TableStore, name: str, judged: DataFrame) -> DataFrame:
    """Write the rejected rows to a table of their own and return the sound ones."""
    store.replace(f"quarantined_{name}", judged.where("failed_check is not null"))
    return judged.where("failed_check is null").drop("failed_check")


def load_sound_rows(store: TableStore, source: Tables) -> DataFrame:
    """Load all rows that pass the critical checks; one row per forecast day appended.

    Rejected forecast rows, seed lines and bridge pairs go to ``quarantined_*`` tables
    with the check they fail.  Dimensions are replaced by their current sound rows,
    unseen days appended and every stored day without grades graded.  Stored forecasts
    and grades never change, and a second run appends nothing.
    """
    shared_work_dir(store.spark)
    responses = source.forecast_responses
    loads.quarantine_rejected(store, responses)
    judged = quarantine.judge_forecasts(ingest.forecast_rows(responses)).checkpoint()
    batch = ingest.dedupe_keep_first(_set_aside(store, "forecasts", judged)).drop("step")

    seed_tables = {name: source[name] for name in loads.DIMENSIONS}
    for name in quarantine.REQUIRED:
        judged = quarantine.judge_seed(source[name], name, schemas.SEED_KEYS[name])
        seed_tables[name] = _set_aside(store, name, judged)
    pairs = quarantine.judge_pairs(source.warehouse_cargo, seed_tables["warehouses"], seed_tables["cargo_types"])
    dims = loads.refresh_dimensions(store, seed_tables | {"warehouse_cargo": _set_aside(store, "warehouse_cargo", pairs)})

    landed = loads.land_batch(store, batch)
    loads.add_placeholder_codes(store, landed)
    written, _, _ = loads.append_forecasts(store, landed)
    graded = loads.append_assessments(store, dims["warehouses"], dims["cargo_types"], dims["warehouse_cargo"])
    grades = graded.groupBy(*DAY).agg(F.count(F.lit(1)).alias("new_assessments"))
    return (
        landed.join(written.select(*DAY), DAY, "left_semi")
        .join(grades, DAY, "left")
        .select(*DAY, "seq", *ingest.FORECAST_COLUMNS, F.coalesce("new_assessments", F.lit(0).cast("long")).alias("new_assessments"))
    )


def load_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed forecasts of ``root`` place by place into a fresh store."""
    m = Model(spark, root)
    store = TableStore.fresh(spark, source=root)
    return load_places(store, m.responses, m.locations_now, m.warehouses_now, m.cargo_now, m.tables.warehouse_cargo)


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Load what is sound of the tables in ``root`` into a fresh store, the rest set aside."""
    return load_sound_rows(TableStore.fresh(spark, source=root), Tables(spark, root))
