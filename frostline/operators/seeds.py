"""Seed dimensions: current rows, merges and lookups.

Seed files list one line per version of a row; a later ``line_no`` supersedes
an earlier one for the same key.  Every operator here is a grouped aggregate
or an equi-join, so it runs partial aggregation before any shuffle and never
gathers a table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.sources import schemas

# Placeholder row for a weather code that the lookup lacks: the description names the
# code, followed by a thermometer icon, severity 2, category Other and a grey colour.
PLACEHOLDER_DESCRIPTION = ("WMO code ", " — description pending review")
PLACEHOLDER_ICON = "🌡️"
PLACEHOLDER_SEVERITY = 2
PLACEHOLDER_CATEGORY = "Other"
PLACEHOLDER_COLOR = "#808080"


def current_rows(seed: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Per key, the line with the highest ``line_no``, without ``line_no``.

    ``max`` over a struct led by ``line_no`` picks the winning line in one
    aggregate with map-side combine; equal line numbers are copies.
    """
    others = [c for c in seed.columns if c not in (key, order)]
    return (
        seed.groupBy(key)
        .agg(F.max(F.struct(order, *others)).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def current_locations(locations: DataFrame) -> DataFrame:
    return current_rows(locations, "location_id")


def current_warehouses(warehouses: DataFrame) -> DataFrame:
    return current_rows(warehouses, "warehouse_id")


def current_cargo(cargo_types: DataFrame) -> DataFrame:
    return current_rows(cargo_types, "cargo_type_id")


def current_codes(weather_codes: DataFrame) -> DataFrame:
    return current_rows(weather_codes, "weather_code_id")


def distinct_pairs(bridge: DataFrame) -> DataFrame:
    """Distinct bridge pairs with both keys present; orphans are kept."""
    return bridge.where(F.col("warehouse_id").isNotNull() & F.col("cargo_type_id").isNotNull()).select(
        "warehouse_id", "cargo_type_id"
    ).distinct()


def valid_pairs(bridge: DataFrame, warehouses_now: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """Bridge pairs whose warehouse and cargo type both have a current row, with the site.

    Output: warehouse_id, cargo_type_id, location_id (the warehouse's current site,
    which may be null and then matches no forecast).
    """
    sites = warehouses_now.select("warehouse_id", "location_id")
    return (
        distinct_pairs(bridge)
        .join(sites, "warehouse_id")
        .join(cargo_now.select("cargo_type_id"), "cargo_type_id", "left_semi")
        .select("warehouse_id", "cargo_type_id", "location_id")
    )


def insert_missing_pairs(bridge: DataFrame, stored_bridge: DataFrame | None = None) -> DataFrame:
    """Pairs of the bridge seed that the stored bridge lacks; repeats are ignored."""
    new = distinct_pairs(bridge)
    if stored_bridge is not None:
        new = new.join(stored_bridge, ["warehouse_id", "cargo_type_id"], "left_anti")
    return new


def placeholder_values(code: str = "weather_code_id") -> dict[str, Column]:
    """What the lookup shows for a code that no seed line describes, by column."""
    prefix, suffix = PLACEHOLDER_DESCRIPTION
    return {
        "description": F.concat(F.lit(prefix), F.col(code).cast("string"), F.lit(suffix)),
        "icon": F.lit(PLACEHOLDER_ICON),
        "severity_level": F.lit(PLACEHOLDER_SEVERITY).cast("smallint"),
        "category": F.lit(PLACEHOLDER_CATEGORY),
        "color_hex": F.lit(PLACEHOLDER_COLOR),
    }


def placeholder_codes(codes_in_use: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Placeholder lookup rows for codes in use that appear on no line of the lookup.

    ``codes_in_use`` has one column ``weather_code_id``; nulls and repeats are ignored.
    """
    missing = (
        codes_in_use.where(F.col("weather_code_id").isNotNull())
        .select("weather_code_id")
        .distinct()
        .join(weather_codes.select("weather_code_id"), "weather_code_id", "left_anti")
    )
    return missing.select("weather_code_id", *[value.alias(c) for c, value in placeholder_values().items()])


def code_lookup(weather_codes: DataFrame, codes_in_use: DataFrame) -> DataFrame:
    """Stored weather code lookup: current seed codes plus placeholders for unknown codes in use."""
    seeded = current_codes(weather_codes)
    cols = [f.name for f in schemas.without(schemas.WEATHER_CODES, "line_no").fields]
    return seeded.select(*cols).unionByName(placeholder_codes(codes_in_use, weather_codes))


def merge_dimension(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    supplied: list[str],
    order: str = "line_no",
) -> DataFrame:
    """Upsert: new keys are inserted, supplied columns of existing keys overwritten.

    Update lines apply in ``order``, so the last line for a key wins.  A supplied
    null overwrites (it is not a missing value).  Columns the updates do not
    supply keep the target's value, or are null for a new key.  Nothing is deleted.
    """
    latest = (
        updates.groupBy(key)
        .agg(F.max(F.struct(order, *supplied)).alias("_u"))
        .select(F.col(key).alias("_uk"), *[F.col(f"_u.{c}").alias(f"_u_{c}") for c in supplied])
    )
    joined = target.join(latest, target[key] == latest["_uk"], "full_outer")
    has_update = F.col("_uk").isNotNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(target[key], F.col("_uk")).alias(key))
        elif c in supplied:
            out.append(F.when(has_update, F.col(f"_u_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c].alias(c))
    return joined.select(*out)


def duplicate_keys(seed: DataFrame, table_name: str, key: str) -> DataFrame:
    """Ids on two or more lines, with the line a merge keeps (null ids count as one value)."""
    return (
        seed.groupBy(key)
        .agg(F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("winning_line_no"))
        .where(F.col("lines") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("long").alias("id"),
            "lines",
            "winning_line_no",
        )
    )
