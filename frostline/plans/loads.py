"""Write jobs: landing the feed, refreshing seeds and appending history.

The store-level functions (taking a ``TableStore``) are what a scheduler or the
stream calls; the ``(spark, root)`` functions run one job against a fresh
store that starts from the tables in ``root`` (which is never written) and
return the rows they wrote, read back from storage.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.operators import ingest, loading, quality, scoring, seeds
from frostline.plans.model import Model
from frostline.sources import schemas
from frostline.sources.day_index import last_id, stored_days
from frostline.sources.tables import Tables, TableStore, by_date, path_exists, shared_work_dir, write_text

log = logging.getLogger(__name__)

DIMENSIONS = ["locations", "weather_codes", "cargo_types", "warehouses"]
SNAPSHOT = "forecast_snapshot"
QUARANTINE = "quarantined_responses"
BATCH = "forecast_batch"


# -- store-level steps ------------------------------------------------------

def quarantine_rejected(store: TableStore, responses: DataFrame) -> DataFrame:
    """Set aside the raw rows of responses whose arrays do not match their axis."""
    rejected = ingest.rejected_responses(responses).select("seq")
    return store.replace(QUARANTINE, responses.join(rejected, "seq", "left_semi"))


def land_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Write the typed forecast batch and its snapshot (the snapshot replaces the last one)."""
    written = store.replace(BATCH, batch)
    store.write_snapshot(SNAPSHOT, written.drop("seq"))
    return written


def refresh_dimensions(store: TableStore, seed_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace each dimension with its current seed rows and the bridge with its distinct pairs.

    The code lookup keeps stored rows that no seed line describes: placeholders added by earlier loads.
    """
    current = {name: seeds.current_rows(seed_tables[name], schemas.SEED_KEYS[name]) for name in DIMENSIONS}
    seeded = current["weather_codes"]
    extra = store.read("weather_codes").join(seeded.select("weather_code_id"), "weather_code_id", "left_anti")
    current["weather_codes"] = seeded.unionByName(extra)
    current["warehouse_cargo"] = seeds.distinct_pairs(seed_tables["warehouse_cargo"])
    return {name: store.replace(name, rows) for name, rows in current.items()}


def add_placeholder_codes(store: TableStore, batch: DataFrame) -> DataFrame:
    """Append placeholder lookup rows for codes used by stored or incoming forecasts.

    Codes of the stored history are looked up by the first load only: later rows were when they came in.
    """
    checked = f"{store.root}/weather_codes/history_checked"
    in_use, first = batch.select("weather_code_id"), not path_exists(store.spark, checked)
    if first:
        in_use = in_use.unionByName(store.read("daily_forecasts").select("weather_code_id"))
    written = store.append("weather_codes", seeds.placeholder_codes(in_use, store.read("weather_codes")))
    if first:
        write_text(store.spark, checked, "")
    return written


def append_history(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Append rows to a history table in one write by date, with ids above the stored ones, and index their days."""
    id_column = schemas.FACT_IDS[name]
    columns = schemas.TABLES[name].fieldNames()
    rows = by_date(rows.select(*[c for c in columns if c != id_column]))
    written = store.append(name, loading.with_next_ids(rows, last_id(store, name), id_column).select(*columns))
    stored_days(store, name)
    return written


COUNTS = "job_counts"
COUNTS_TYPE = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.LongType()),
])


def record_counts(store: TableStore, job: str, **counts: int) -> None:
    """Add what a job did to the store's report table, which ``job_counts`` reads."""
    lines = [json.dumps({"job": job, "measure": name, "value": n}) for name, n in counts.items()]
    write_text(store.spark, f"{store.root}/{COUNTS}/{uuid.uuid4().hex}.json", "\n".join(lines))


def job_counts(store: TableStore) -> DataFrame:
    """What the jobs run against a store reported: ``job, measure, value``, one row per figure and run."""
    return store.spark.read.schema(COUNTS_TYPE).json(f"{store.root}/{COUNTS}")


def append_forecasts(store: TableStore, batch: DataFrame) -> tuple[DataFrame, int, int]:
    """Append batch days not stored yet, with fresh ids; returns (rows written, inserted, skipped).

    Only the stored files of the batch's dates are read.
    """
    new = loading.new_forecast_days(batch, store.read("daily_forecasts"))
    written = append_history(store, "daily_forecasts", new)
    inserted = written.count()
    skipped = batch.count() - inserted
    record_counts(store, "forecast_append", inserted=inserted, skipped=skipped)
    log.info("forecast days: %d inserted, %d already stored and skipped", inserted, skipped)
    return written, inserted, skipped


ADVICE = "advice_texts"
ADVICE_TYPE = T.StructType([
    T.StructField("risk_level", T.StringType()),
    T.StructField("recommended_action", T.StringType()),
])


def advice_texts(store: TableStore) -> DataFrame:
    """The advice text per risk level, kept as a five-row lookup table in the store.

    Built once from the stored assessments (the text each level was stored
    with) and read back afterwards, so daily runs and stream micro-batches do
    not rescan the whole assessment history for five strings.
    """
    if store.replaced(ADVICE):
        return store.read(ADVICE, ADVICE_TYPE)
    return store.replace(ADVICE, scoring.action_texts(store.read("risk_assessments")))


def append_assessments(
    store: TableStore, warehouses_now: DataFrame, cargo_now: DataFrame, bridge: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Grade every stored forecast day without any assessment and append the grades in one write.

    With ``days`` (site and date) only those are looked at.  Which days are pending comes from
    the day indexes of both tables; of the history, only the forecasts of those dates are read.
    """
    pairs = seeds.valid_pairs(bridge, warehouses_now, cargo_now)
    stored = stored_days(store, "daily_forecasts").select(*loading.DAY)
    pending = loading.unassessed_forecasts(stored, stored_days(store, "risk_assessments"))
    pending = pending.join(pairs.select("location_id"), "location_id", "left_semi")
    if days is not None:
        pending = pending.join(days.select(*loading.DAY), loading.DAY, "left_semi")
    shared_work_dir(store.spark)
    pending = pending.checkpoint()
    forecasts = loading.within_batch_dates(store.read("daily_forecasts"), pending).join(pending, loading.DAY, "left_semi")
    return append_history(store, "risk_assessments", scoring.build_assessments(forecasts, pairs, cargo_now, advice_texts(store)))


def repair_partial_days(
    store: TableStore, warehouses_now: DataFrame, cargo_now: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Append the grades that current pairs lack on days that already have some, in one write.

    Stored rows never change, and days without any grade are left to ``append_assessments``.
    """
    key = ["forecast_id", "warehouse_id", "cargo_type_id"]
    begun = store.read("daily_forecasts").join(stored_days(store, "risk_assessments"), loading.DAY, "left_semi")
    pairs = seeds.valid_pairs(bridge, warehouses_now, cargo_now)
    graded = scoring.build_assessments(begun, pairs, cargo_now, advice_texts(store))
    missing = graded.join(store.read("risk_assessments").select(*key), key, "left_anti")
    return append_history(store, "risk_assessments", missing)


def refresh_reports(store: TableStore, views: dict[str, DataFrame]) -> DataFrame:
    """Write each view out in full in place of its last version; one row per view on what it now holds."""
    held = [
        store.replace(name, view)
        .agg(
            F.count(F.lit(1)).alias("rows_written"),
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
        )
        .select(F.lit(name).alias("view_name"), "rows_written", "first_date", "last_date")
        for name, view in views.items()
    ]
    return reduce(DataFrame.unionByName, held)


def typed_batch(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the landed responses and the keep-first batch, each computed once.

    Both are checkpointed to the shared folder: the gate reports read the rows,
    and the batch feeds the checks, the placeholder codes and the append.
    """
    rows = ingest.forecast_rows(responses).checkpoint()
    batch = ingest.dedupe_keep_first(rows).select(
        "location_id", "forecast_date", "seq", *ingest.FORECAST_COLUMNS
    ).checkpoint()
    return rows, batch


@dataclass
class RunSummary:
    run_status: str
    critical_findings: int
    warnings: int
    new_forecasts: int
    new_assessments: int


def run_daily_load(store: TableStore, source: Tables) -> RunSummary:
    """The daily batch load, in order, gated by both quality gates.

    Nothing is written unless every critical check passes.  Rerunning over the
    resulting tables appends nothing, and a run that stopped between the two
    appends is finished by the next one.
    """
    responses = source.forecast_responses
    rows, batch = typed_batch(responses)
    forecast_gate = quality.run_gate(
        quality.forecast_gate_report(responses, source.locations, rows, source.columns(quality.RESPONSES))
    )
    seed_gate = quality.run_gate(
        quality.source_gate_report(source.warehouses, source.cargo_types, source.warehouse_cargo, batch)
    )
    critical = len(forecast_gate.critical) + len(seed_gate.critical)
    warnings = len(forecast_gate.warnings) + len(seed_gate.warnings)
    if critical:
        return RunSummary("halted", critical, warnings, 0, 0)
    seed_tables = {name: source[name] for name in [*DIMENSIONS, "warehouse_cargo"]}
    dims = refresh_dimensions(store, seed_tables)
    quarantine_rejected(store, responses)
    landed = land_batch(store, batch)
    add_placeholder_codes(store, landed)
    _, inserted, _ = append_forecasts(store, landed)
    graded = append_assessments(store, dims["warehouses"], dims["cargo_types"], dims["warehouse_cargo"])
    return RunSummary("loaded", critical, warnings, inserted, graded.count())


# -- jobs over a source folder ----------------------------------------------

def response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses to one typed forecast row per site and local date, with snapshot."""
    source = Tables(spark, root)
    store = TableStore.fresh(spark, source=root)
    quarantine_rejected(store, source.forecast_responses)
    written = land_batch(store, ingest.forecast_batch(source.forecast_responses))
    return written.select("location_id", "forecast_date", "seq", *ingest.FORECAST_COLUMNS)


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose arrays do not match their time axis, quarantined, with the lengths found."""
    store = TableStore.fresh(spark, source=root)
    quarantined = quarantine_rejected(store, Tables(spark, root).forecast_responses)
    return ingest.rejected_responses(quarantined)


def forecast_append(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append batch days whose site and date are not stored yet, each with a new id.

    Pass a store to keep the result; ``job_counts`` of it tells how many days were inserted and skipped.
    """
    source = Tables(spark, root)
    store = store or TableStore.fresh(spark, source=root)
    batch = store.replace(BATCH, ingest.forecast_batch(source.forecast_responses))
    written, _, _ = append_forecasts(store, batch)
    return written


def assessment_append(spark: SparkSession, root: str) -> DataFrame:
    """Grade every stored forecast day without assessments and append the grades."""
    source = Tables(spark, root)
    store = TableStore.fresh(spark, source=root)
    return append_assessments(
        store,
        seeds.current_warehouses(source.warehouses),
        seeds.current_cargo(source.cargo_types),
        source.warehouse_cargo,
    )


def partial_day_repair(spark: SparkSession, root: str) -> DataFrame:
    """Append the missing grades of current pairs on days that are only partly graded."""
    m = Model(spark, root)
    store = TableStore.fresh(spark, source=root)
    return repair_partial_days(store, m.warehouses_now, m.cargo_now, m.tables.warehouse_cargo)


def reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the four reporting views as tables for outside tools and report their size and dates."""
    m = Model(spark, root)
    views = {
        "vw_daily_forecast": m.daily,
        "vw_risk_assessments": m.risk_view,
        "vw_warehouse_summary": m.summary,
        "vw_executive_kpis": m.kpis,
    }
    return refresh_reports(TableStore.fresh(spark, source=root), views)


def seed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the source checks and, when none is critical, replace each dimension table."""
    source = Tables(spark, root)
    batch = ingest.forecast_batch(source.forecast_responses)
    gate = quality.run_gate(
        quality.source_gate_report(source.warehouses, source.cargo_types, source.warehouse_cargo, batch)
    )
    names = [*DIMENSIONS, "warehouse_cargo"]
    if not gate.passed:
        counts = {n: 0 for n in names}
    else:
        store = TableStore.fresh(spark, source=root)
        written = refresh_dimensions(store, {n: source[n] for n in names})
        counts = {n: written[n].count() for n in names}
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


def upsert_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Merge the warehouse correction feed into the current warehouses and write the result."""
    source = Tables(spark, root)
    merged = seeds.merge_dimension(
        seeds.current_warehouses(source.warehouses),
        source.warehouse_changes,
        "warehouse_id",
        ["warehouse_name", "street_address"],
    )
    store = TableStore.fresh(spark, source=root)
    return store.replace("warehouses", merged)


def bridge_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Bridge seed pairs the stored bridge lacks; the stored bridge starts empty."""
    return seeds.insert_missing_pairs(Tables(spark, root).warehouse_cargo)


def _codes_in_use(source: Tables) -> DataFrame:
    return source.daily_forecasts.select("weather_code_id").unionByName(
        ingest.forecast_batch(source.forecast_responses).select("weather_code_id")
    )


def repair_missing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder lookup rows for codes in use that the seed lacks, merged into the stored lookup."""
    source = Tables(spark, root)
    store = TableStore.fresh(spark, source=root)
    lookup = store.replace("weather_codes", seeds.code_lookup(source.weather_codes, _codes_in_use(source)))
    known = source.weather_codes.select("weather_code_id")
    return lookup.join(known, "weather_code_id", "left_anti")


def weather_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The stored weather code lookup: merged seed codes plus placeholders for codes in use."""
    source = Tables(spark, root)
    return seeds.code_lookup(source.weather_codes, _codes_in_use(source))


def daily_load_run(spark: SparkSession, root: str) -> DataFrame:
    """One daily batch load against a fresh store seeded from ``root``; one summary row."""
    store = TableStore.fresh(spark, source=root)
    summary = run_daily_load(store, Tables(spark, root))
    return spark.createDataFrame(
        [(summary.run_status, summary.critical_findings, summary.warnings, summary.new_forecasts,
          summary.new_assessments)],
        "run_status string, critical_findings bigint, warnings bigint, new_forecasts bigint, new_assessments bigint",
    )

