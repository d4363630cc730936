"""Seed files and landed responses in text formats.

Seed CSV files carry a header; a file may hold only some of its table's
columns (the weather code file, for one, has only id and description), so
columns are matched by name and cast to the declared type, and missing ones
are null.  Each line gets ``line_no`` in file order, so a later line for the
same key supersedes an earlier one, as in the Parquet seed tables.  A table may
be a folder of several files, which then follow one another by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.ordering import number_rows
from frostline.sources import schemas
from frostline.sources.tables import TableStore, path_exists

#: Where a line stands: its file, the part of the file that one task reads, and its place in that part.
FILE_POSITION = ["_metadata.file_path AS _file", "_metadata.file_block_start AS _block", "monotonically_increasing_id() AS _row"]
SEED_FILES = ["warehouses", "cargo_types", "warehouse_cargo", "weather_codes"]


def read_seed_csv(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.csv`` for each seed table, typed by name.

    Fails before reading anything if a file is missing.  Values that do not
    parse as their column's type become null, which the required-field and
    constraint checks then report.
    """
    names = names or SEED_FILES
    missing = [n for n in names if not path_exists(spark, f"{folder}/{n}.csv")]
    if missing:
        raise FileNotFoundError(f"seed files missing in {folder}: {', '.join(missing)}")
    out = {}
    for name in names:
        raw = spark.read.option("header", "true").csv(f"{folder}/{name}.csv")
        schema = schemas.TABLES[name]
        cols = []
        for field in schema.fields:
            if field.name == "line_no":
                continue
            if field.name in raw.columns:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        rows = raw.select(*cols, *map(F.expr, FILE_POSITION))
        if "line_no" in schema.fieldNames():
            # Spark reads large files first, so the order of its tasks says nothing about that of the lines.
            rows = number_rows(rows, [F.col("_file"), F.col("_block"), F.col("_row")], "line_no")
        out[name] = rows.select(*schema.fieldNames())
    return out


def write_forecast_csv(batch: DataFrame, path: str) -> None:
    """Overwrite a six-column forecast snapshot with a header."""
    batch.select(
        "forecast_date", "weather_code_id", "temp_max_f", "temp_min_f", "humidity_avg_pct", "precipitation_prob_pct"
    ).write.mode("overwrite").option("header", "true").csv(path)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored as JSON lines, read with the declared response schema."""
    return spark.read.schema(schemas.FORECAST_RESPONSES).json(path)


def init_tables(store: TableStore, names: list[str] | None = None) -> list[str]:
    """Create every stored table that exists neither in the source nor in the store, empty.

    Existing tables are never touched; returns the names created.
    """
    created = []
    for name in names or list(schemas.TABLES):
        in_source = store.source is not None and path_exists(store.spark, f"{store.source}/{name}.parquet")
        in_store = path_exists(store.spark, f"{store.root}/{name}")
        if not in_source and not in_store:
            store.replace(name, store.read(name))
            created.append(name)
    return created


def attach_location(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stamp each row with the site id resolved for its (city, state), replacing any id it carried.

    ``resolved`` is the output of the site resolution (one row per city and
    state); rows whose names matched no site get a null id.
    """
    ids = resolved.select(F.col("city").alias("_city"), F.col("state").alias("_state"),
                          F.col("location_id").alias("_resolved"))
    joined = rows.join(ids, (F.col("city") == F.col("_city")) & (F.col("state") == F.col("_state")), "left")
    return joined.withColumn("location_id", F.col("_resolved")).drop("_city", "_state", "_resolved")
