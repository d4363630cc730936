"""Data-quality checks and the gates that stop a load.

Every check returns report rows in one layout::

    check_id, table_name, subject, severity ('critical' | 'warning'), violations

The checks over typed forecast rows (nulls, repeated dates, ranges, horizon)
share one scan: ``forecast_row_report`` reduces the rows per (response, date),
then per response, then to one row, so a gate reads the landed data once and
every step combines map-side.  A gate collects only its few report rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.functions import risk
from frostline.sources import schemas

CRITICAL, WARNING = "critical", "warning"

REPORT_SCHEMA = T.StructType([
    T.StructField("check_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("subject", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("violations", T.LongType(), True),
])

RESPONSES = "forecast_responses"
BATCH = "forecast_batch"

TYPED_FORECAST_COLUMNS = [
    "forecast_date",
    "weather_code_id",
    "temp_max_f",
    "temp_min_f",
    "humidity_avg_pct",
    "precipitation_prob_pct",
]

HORIZON_DAYS = 7


def report_row(check_id: str, table: str, subject: str, severity: str, violations: Column) -> list[Column]:
    return [
        F.lit(check_id).alias("check_id"),
        F.lit(table).alias("table_name"),
        F.lit(subject).alias("subject"),
        F.lit(severity).alias("severity"),
        violations.cast("long").alias("violations"),
    ]


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _unpivot_report(one_row: DataFrame, entries: list[tuple[str, str, str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into report rows: (check_id, table, subject, severity, column)."""
    structs = [
        F.struct(*report_row(cid, table, subject, sev, F.col(column)))
        for cid, table, subject, sev, column in entries
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


# -- forecast-stage checks -------------------------------------------------

def temperature_out() -> Column:
    return risk.out_of_range(F.col("temp_max_f"), risk.TEMPERATURE_RANGE_F) | risk.out_of_range(
        F.col("temp_min_f"), risk.TEMPERATURE_RANGE_F
    )


def humidity_out() -> Column:
    return risk.out_of_range(F.col("humidity_avg_pct"), risk.HUMIDITY_RANGE_PCT)


def forecast_row_report(rows: DataFrame, table: str = RESPONSES) -> DataFrame:
    """V2, V3, V4, V5 and V7 over typed forecast rows (before de-duplication), in one pass."""
    per_date = rows.groupBy("seq", "forecast_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in TYPED_FORECAST_COLUMNS],
        F.count_if(temperature_out()).alias("_temp"),
        F.count_if(humidity_out()).alias("_hum"),
    )
    sums = ["_rows", "_temp", "_hum", *[f"_null_{c}" for c in TYPED_FORECAST_COLUMNS]]
    per_response = per_date.groupBy("seq").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count(F.lit(1)).alias("_dates"),
    )
    total = per_response.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
        F.coalesce(F.sum(F.col("_rows") - F.col("_dates")), F.lit(0)).alias("_repeats"),
        F.count_if(F.col("_dates") != HORIZON_DAYS).alias("_horizon"),
    )
    entries = [("V2", table, c, CRITICAL, f"_null_{c}") for c in TYPED_FORECAST_COLUMNS]
    entries += [
        ("V3", table, "forecast_date", CRITICAL, "_repeats"),
        ("V4", table, "temperature", WARNING, "_temp"),
        ("V5", table, "humidity", WARNING, "_hum"),
        ("V7", table, "days", WARNING, "_horizon"),
    ]
    return _unpivot_report(total, entries)


def _only(report: DataFrame, check_id: str) -> DataFrame:
    return report.where(F.col("check_id") == check_id)


def check_nulls(rows: DataFrame) -> DataFrame:
    return _only(forecast_row_report(rows), "V2")


def check_duplicate_dates(rows: DataFrame) -> DataFrame:
    return _only(forecast_row_report(rows), "V3")


def check_temperature_range(rows: DataFrame) -> DataFrame:
    return _only(forecast_row_report(rows), "V4")


def check_humidity_range(rows: DataFrame) -> DataFrame:
    return _only(forecast_row_report(rows), "V5")


def check_horizon(rows: DataFrame) -> DataFrame:
    return _only(forecast_row_report(rows), "V7")


def check_columns(spark: SparkSession, columns: list[str], expected: list[str] | None = None,
                  table: str = RESPONSES) -> DataFrame:
    """V6: expected columns that are missing (critical) and unexpected ones (warning).

    Works from the schema alone, so it costs no job.
    """
    expected = expected or schemas.RESPONSE_LAYOUT
    missing = len([c for c in expected if c not in columns])
    extra = len([c for c in columns if c not in expected])
    return spark.createDataFrame(
        [("V6", table, "missing", CRITICAL, missing), ("V6", table, "extra", WARNING, extra)],
        REPORT_SCHEMA,
    )


def check_response_present(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """V1: requested sites (every location id) without any landed response."""
    return silent_sites(responses, locations).agg(
        *report_row("V1", RESPONSES, "location_id", CRITICAL, F.count(F.lit(1)))
    )


def silent_sites(responses: DataFrame, locations: DataFrame) -> DataFrame:
    requested = locations.where(F.col("location_id").isNotNull()).select("location_id").distinct()
    return requested.join(responses.select("location_id"), "location_id", "left_anti")


# -- seed-stage checks -----------------------------------------------------

REQUIRED_FIELDS = {
    "warehouses": ["warehouse_id", "warehouse_name"],
    "cargo_types": ["cargo_type_id", "cargo_name", "temp_max_f", "humidity_max_pct"],
    "warehouse_cargo": ["warehouse_id", "cargo_type_id"],
    BATCH: ["forecast_date", "weather_code_id", "temp_max_f", "humidity_avg_pct"],
}


def null_report(df: DataFrame, table: str, columns: list[str], check_id: str) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    return _unpivot_report(one, [(check_id, table, c, CRITICAL, c) for c in present])


def check_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """V8: nulls in the fields each seed table and the forecast batch must carry."""
    return union_reports(
        null_report(tables[name], name, cols, "V8") for name, cols in REQUIRED_FIELDS.items() if name in tables
    )


def surplus_keys() -> Column:
    """Aggregate over ``groupBy(keys).count()``: c - 1 per key value seen c times."""
    return F.coalesce(F.sum(F.col("count") - 1), F.lit(0))


def key_report(df: DataFrame, table: str, keys: list[str], check_id: str, subject: str | None = None) -> DataFrame:
    counts = df.groupBy(*keys).count()
    return counts.agg(*report_row(check_id, table, subject or ", ".join(keys), CRITICAL, surplus_keys()))


UNIQUE_KEYS = {
    "warehouses": ["warehouse_id"],
    "cargo_types": ["cargo_type_id"],
    BATCH: ["location_id", "forecast_date"],
}


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """V9: surplus key values; null is a value like any other."""
    return union_reports(key_report(tables[n], n, k, "V9") for n, k in UNIQUE_KEYS.items() if n in tables)


def orphan_ids(bridge: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return (
        bridge.where(F.col(key).isNotNull())
        .select(key)
        .distinct()
        .join(parent.select(key), key, "left_anti")
    )


def check_orphans(bridge: DataFrame, warehouses: DataFrame, cargo_types: DataFrame) -> DataFrame:
    """V10: distinct bridge ids that name no line of warehouses or cargo types."""
    return union_reports(
        orphan_ids(bridge, parent, key).agg(
            *report_row("V10", "warehouse_cargo", key, CRITICAL, F.count(F.lit(1)))
        )
        for key, parent in (("warehouse_id", warehouses), ("cargo_type_id", cargo_types))
    )


def orphan_bridge_rows(bridge: DataFrame, warehouses: DataFrame, cargo_types: DataFrame) -> DataFrame:
    """Bridge pairs naming a missing warehouse or cargo type, with how often each occurs."""
    pairs = bridge.groupBy("warehouse_id", "cargo_type_id").agg(F.count(F.lit(1)).alias("rows"))
    wh = warehouses.select(F.col("warehouse_id").alias("_w")).distinct().withColumn("_wk", F.lit(True))
    cg = cargo_types.select(F.col("cargo_type_id").alias("_c")).distinct().withColumn("_ck", F.lit(True))
    flagged = (
        pairs.join(wh, pairs.warehouse_id == wh._w, "left")
        .join(cg, pairs.cargo_type_id == cg._c, "left")
        .select(
            "warehouse_id",
            "cargo_type_id",
            (F.col("warehouse_id").isNotNull() & F.col("_wk").isNull()).alias("orphan_warehouse"),
            (F.col("cargo_type_id").isNotNull() & F.col("_ck").isNull()).alias("orphan_cargo"),
            F.col("rows").cast("long").alias("rows"),
        )
    )
    return flagged.where(F.col("orphan_warehouse") | F.col("orphan_cargo"))


def recheck_temperature_range(batch: DataFrame) -> DataFrame:
    """V11: forecast batch rows with a temperature outside the plausible range."""
    return batch.agg(*report_row("V11", BATCH, "temperature", WARNING, F.count_if(temperature_out())))


def check_min_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """V12: a seed table the scoring needs has no rows (reads at most one row per table)."""
    return union_reports(
        tables[name].limit(1).agg(
            *report_row("V12", name, "rows", WARNING, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))
        )
        for name in ("warehouses", "cargo_types", "warehouse_cargo")
    )


def range_violation_rows(rows: DataFrame) -> DataFrame:
    """Forecast rows behind the temperature and humidity warnings; they stay in the batch."""
    flagged = rows.select(
        "seq",
        "step",
        "location_id",
        "forecast_date",
        "temp_max_f",
        "temp_min_f",
        "humidity_avg_pct",
        temperature_out().alias("temp_out"),
        humidity_out().alias("humidity_out"),
    )
    return flagged.where(F.col("temp_out") | F.col("humidity_out"))


# -- gates -----------------------------------------------------------------

def forecast_gate_report(responses: DataFrame, locations: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every forecast-stage check, as one report; ``columns`` are those of the landed files themselves."""
    spark = responses.sparkSession
    return union_reports([
        check_columns(spark, columns),
        check_response_present(responses, locations),
        forecast_row_report(rows),
    ])


def source_gate_report(warehouses: DataFrame, cargo_types: DataFrame, bridge: DataFrame, batch: DataFrame) -> DataFrame:
    """Every seed-stage check over the seed tables (all lines) and the forecast batch."""
    tables = {"warehouses": warehouses, "cargo_types": cargo_types, "warehouse_cargo": bridge, BATCH: batch}
    return union_reports([
        check_required_fields(tables),
        check_unique_keys(tables),
        check_orphans(bridge, warehouses, cargo_types),
        recheck_temperature_range(batch),
        check_min_rows(tables),
    ])


class GateResult:
    """The collected report of a gate and the decision taken on it."""

    def __init__(self, rows: list):
        self.rows = rows
        self.critical = [r for r in rows if r["severity"] == CRITICAL and (r["violations"] or 0) > 0]
        self.warnings = [r for r in rows if r["severity"] == WARNING and (r["violations"] or 0) > 0]

    @property
    def passed(self) -> bool:
        return not self.critical


def run_gate(report: DataFrame) -> GateResult:
    """Run every check of a gate, then decide once; only the small report reaches the driver."""
    return GateResult(report.collect())


# -- stored-table audit ----------------------------------------------------

LENGTH_LIMITS = {
    "locations": {"city": 100, "timezone": 100, "state": 50},
    "weather_codes": {"description": 255, "category": 50, "icon": 10, "color_hex": 7},
    "cargo_types": {"cargo_name": 255, "regulatory_body": 100},
    "warehouses": {"warehouse_name": 255, "street_address": 255},
    "risk_assessments": {"temp_risk": 20, "humidity_risk": 20, "precip_risk": 20, "risk_level": 20},
}

PRIMARY_KEYS = {
    "locations": ["location_id"],
    "weather_codes": ["weather_code_id"],
    "cargo_types": ["cargo_type_id"],
    "warehouses": ["warehouse_id"],
    "warehouse_cargo": ["warehouse_id", "cargo_type_id"],
    "daily_forecasts": ["forecast_id"],
    "risk_assessments": ["risk_id"],
}

FOREIGN_KEYS = [
    ("warehouses", "location_id", "locations", "location_id"),
    ("daily_forecasts", "location_id", "locations", "location_id"),
    ("daily_forecasts", "weather_code_id", "weather_codes", "weather_code_id"),
    ("warehouse_cargo", "warehouse_id", "warehouses", "warehouse_id"),
    ("warehouse_cargo", "cargo_type_id", "cargo_types", "cargo_type_id"),
    ("risk_assessments", "warehouse_id", "warehouses", "warehouse_id"),
    ("risk_assessments", "cargo_type_id", "cargo_types", "cargo_type_id"),
    ("risk_assessments", "forecast_id", "daily_forecasts", "forecast_id"),
]


STORED_UNIQUE_KEYS = {"daily_forecasts": ["location_id", "forecast_date"]}
NOT_NULL = {"weather_codes": ["description"]}


def _constraint_rules() -> list[tuple[str, str, str]]:
    """Every rule as (table, kind, columns)."""
    rules = [(table, "pk", ", ".join(keys)) for table, keys in PRIMARY_KEYS.items()]
    rules += [(table, "unique", ", ".join(keys)) for table, keys in STORED_UNIQUE_KEYS.items()]
    rules += [(table, "not_null", c) for table, columns in NOT_NULL.items() for c in columns]
    rules += [(child, "fk", column) for child, column, _, _ in FOREIGN_KEYS]
    return rules + [(table, "length", c) for table, limits in LENGTH_LIMITS.items() for c in limits]


def _rule_entries(df: DataFrame, table: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """What each row says about each rule, all rules in one pass: the key it holds, or offers to rows of other tables."""
    as_number = lambda c: F.unix_date(c) if dict(df.dtypes)[c] == "date" else F.col(c).cast("long")

    def entry(rule: tuple[str, str, str], keys: list[str], held: int) -> Column:
        first, second = [*map(as_number, keys), F.lit(0), F.lit(0)][:2]
        return F.struct(
            F.lit(rules.index(rule)).alias("rule"), first.cast("long").alias("key"), second.cast("long").alias("key_2"),
            F.lit(held).cast("long").alias("held"), F.lit(1 - held).alias("offered"),
        )

    entries = []
    for rule in rules:
        owner, kind, columns = rule
        if owner == table and kind in ("pk", "unique"):
            entries.append(entry(rule, columns.split(", "), 1))
        elif owner == table and kind == "fk":
            entries.append(F.when(F.col(columns).isNotNull(), entry(rule, [columns], 1)))
        elif owner == table:
            broken = F.col(columns).isNull() if kind == "not_null" else F.length(columns) > LENGTH_LIMITS[table][columns]
            entries.append(F.when(broken, entry(rule, [], 1)))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if parent == table:
            entries.append(F.when(F.col(parent_column).isNotNull(), entry((child, "fk", column), [parent_column], 0)))
    return df.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("_e.*")


def table_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """V14: key, not-null, reference and length rules the stored tables must keep.

    ``tables`` holds the stored form of every table (seed tables as current rows).  Each is
    read once.  All keys, those that rows hold and those that parent rows offer, meet in one
    aggregate, combined before its shuffle: a key occurring too often or offered by no parent
    breaks its rule.
    """
    rules = _constraint_rules()
    entries = [_rule_entries(df, name, rules) for name, df in tables.items() if name in PRIMARY_KEYS]
    keys = reduce(DataFrame.unionByName, entries).groupBy("rule", "key", "key_2").agg(
        F.sum("held").alias("held"), F.max("offered").alias("offered")
    )
    kind = F.get(F.lit([kind for _, kind, _ in rules]), F.col("rule"))
    complete = F.col("key").isNotNull() & F.col("key_2").isNotNull()
    broken = (
        F.when(kind.isin("pk", "unique") & complete, F.col("held") - 1)
        .when((kind == "fk") & (F.col("offered") == 1), 0)
        .otherwise(F.col("held"))
    )
    found = keys.groupBy("rule").agg(F.sum(broken).alias("violations"))
    named = keys.sparkSession.createDataFrame([(i, t, f"{k}:{c}") for i, (t, k, c) in enumerate(rules)], "rule int, table_name string, subject string")
    return named.join(found, "rule", "left").select(
        F.lit("V14").alias("check_id"), "table_name", "subject", F.lit(CRITICAL).alias("severity"),
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
    )
