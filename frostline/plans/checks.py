"""Data-quality checks and gates over a source folder.

Every function returns report rows ``(check_id, table_name, subject,
severity, violations)`` or, for the row-level companions, the offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import ingest, quality, seeds
from frostline.plans.model import Model


def check_response_present(spark: SparkSession, root: str) -> DataFrame:
    """V1: every requested site returned at least one forecast response."""
    m = Model(spark, root)
    return quality.check_response_present(m.responses, m.tables.locations)


def silent_sites(spark: SparkSession, root: str) -> DataFrame:
    """Requested sites without any landed response, the rows behind V1."""
    m = Model(spark, root)
    return quality.silent_sites(m.responses, m.tables.locations)


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """V2: missing values in each typed forecast column of the landed batch."""
    return quality.check_nulls(Model(spark, root).forecast_rows)


def check_duplicate_dates(spark: SparkSession, root: str) -> DataFrame:
    """V3: local dates repeated inside one response."""
    return quality.check_duplicate_dates(Model(spark, root).forecast_rows)


def check_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """V4: forecast rows with a temperature outside the plausible range (warning)."""
    return quality.check_temperature_range(Model(spark, root).forecast_rows)


def check_humidity_range(spark: SparkSession, root: str) -> DataFrame:
    """V5: forecast rows with humidity outside 0-100 % (warning)."""
    return quality.check_humidity_range(Model(spark, root).forecast_rows)


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """V6: landed columns against the expected layout."""
    return quality.check_columns(spark, Model(spark, root).tables.columns(quality.RESPONSES))


def check_horizon(spark: SparkSession, root: str) -> DataFrame:
    """V7: responses not covering exactly seven local dates (warning)."""
    return quality.check_horizon(Model(spark, root).forecast_rows)


def _source_tables(m: Model) -> dict[str, DataFrame]:
    return {
        "warehouses": m.tables.warehouses,
        "cargo_types": m.tables.cargo_types,
        "warehouse_cargo": m.tables.warehouse_cargo,
        quality.BATCH: m.batch,
    }


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """V8: nulls in the fields each seed table and the forecast batch must carry."""
    return quality.check_required_fields(_source_tables(Model(spark, root)))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """V9: surplus key values in warehouses, cargo types and the forecast batch."""
    return quality.check_unique_keys(_source_tables(Model(spark, root)))


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """V10: bridge ids naming no known warehouse or cargo type."""
    t = Model(spark, root).tables
    return quality.check_orphans(t.warehouse_cargo, t.warehouses, t.cargo_types)


def orphan_bridge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bridge pairs naming a missing warehouse or cargo type, the rows behind V10."""
    t = Model(spark, root).tables
    return quality.orphan_bridge_rows(t.warehouse_cargo, t.warehouses, t.cargo_types)


def recheck_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """V11: forecast batch rows with a temperature outside the plausible range (warning)."""
    return quality.recheck_temperature_range(Model(spark, root).batch)


def check_min_rows(spark: SparkSession, root: str) -> DataFrame:
    """V12: a seed table the scoring needs is empty (warning)."""
    return quality.check_min_rows(_source_tables(Model(spark, root)))


def range_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows behind the temperature and humidity warnings."""
    return quality.range_violation_rows(Model(spark, root).forecast_rows)


def repeated_response_dates(spark: SparkSession, root: str) -> DataFrame:
    """Steps repeating a local date inside one response, the rows behind V3."""
    return ingest.repeated_dates(Model(spark, root).forecast_rows)


def duplicate_seed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse and cargo ids on more than one seed line, with the line a merge keeps."""
    t = Model(spark, root).tables
    return seeds.duplicate_keys(t.warehouses, "warehouses", "warehouse_id").unionByName(
        seeds.duplicate_keys(t.cargo_types, "cargo_types", "cargo_type_id")
    )


def forecast_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast-stage check on the landed responses, as one report."""
    m = Model(spark, root)
    return quality.forecast_gate_report(m.responses, m.tables.locations, m.forecast_rows, m.tables.columns(quality.RESPONSES))


def source_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every seed-stage check on the seed tables and the forecast batch, as one report."""
    m = Model(spark, root)
    t = m.tables
    return quality.source_gate_report(t.warehouses, t.cargo_types, t.warehouse_cargo, m.batch)


def table_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """V14: key, not-null, reference and length rules of the stored tables."""
    m = Model(spark, root)
    tables = {
        "locations": m.locations_now,
        "weather_codes": seeds.current_codes(m.tables.weather_codes),
        "cargo_types": m.cargo_now,
        "warehouses": m.warehouses_now,
        "warehouse_cargo": m.tables.warehouse_cargo,
        "daily_forecasts": m.forecasts,
        "risk_assessments": m.assessments,
    }
    return quality.table_constraint_audit(tables)
