"""The reporting model over a source folder: current seed rows, lookup and views.

Everything is lazy; building the model runs no job.  Each attribute is built
once per model, so one dashboard refresh shares its plans.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import ingest, seeds, views
from frostline.sources.tables import Tables, TableStore


class Model:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    # stored tables
    @cached_property
    def forecasts(self) -> DataFrame:
        return self.tables.daily_forecasts

    @cached_property
    def assessments(self) -> DataFrame:
        return self.tables.risk_assessments

    @cached_property
    def responses(self) -> DataFrame:
        return self.tables.forecast_responses

    # current seed rows (highest line per id)
    @cached_property
    def warehouses_now(self) -> DataFrame:
        return seeds.current_warehouses(self.tables.warehouses)

    @cached_property
    def cargo_now(self) -> DataFrame:
        return seeds.current_cargo(self.tables.cargo_types)

    @cached_property
    def locations_now(self) -> DataFrame:
        return seeds.current_locations(self.tables.locations)

    @cached_property
    def pairs(self) -> DataFrame:
        return seeds.valid_pairs(self.tables.warehouse_cargo, self.warehouses_now, self.cargo_now)

    @cached_property
    def codes(self) -> DataFrame:
        """Weather code lookup for SQL users: seed codes plus placeholders for stored days."""
        return seeds.code_lookup(self.tables.weather_codes, self.forecasts.select("weather_code_id"))

    # landed feed
    @cached_property
    def forecast_rows(self) -> DataFrame:
        return ingest.forecast_rows(self.responses)

    @cached_property
    def batch(self) -> DataFrame:
        return ingest.forecast_batch(self.responses)

    # views
    @cached_property
    def daily(self) -> DataFrame:
        return views.daily_forecast(self.forecasts, seeds.current_codes(self.tables.weather_codes))

    @cached_property
    def risk_view(self) -> DataFrame:
        return views.risk_assessments(self.assessments, self.warehouses_now, self.cargo_now, self.daily)

    @cached_property
    def kpis(self) -> DataFrame:
        return views.executive_kpis(self.daily, self.assessments)

    @cached_property
    def summary(self) -> DataFrame:
        return views.warehouse_summary(self.assessments, self.warehouses_now)

    def at_day(self, day: date | None) -> Model:
        """This model with the assessments of one forecast date only (none for None), read once and kept."""
        one = Model(self.spark, self.root)
        rows = self.assessments.where(F.col("forecast_date") == F.lit(day).cast("date"))
        one.assessments = TableStore.fresh(self.spark).replace("day_assessments", rows)
        return one

    def with_ids(self, ids: DataFrame) -> Model:
        """This model with only the assessments whose ``risk_id`` is in ``ids``, a small table."""
        one = Model(self.spark, self.root)
        wanted = F.broadcast(ids.select(F.col("risk_id").alias("_wanted")))
        one.assessments = self.assessments.join(wanted, F.col("risk_id").eqNullSafe(F.col("_wanted")), "left_semi")
        return one

    def register_views(self) -> list[str]:
        """Register the stored tables and the four reporting views as temporary views for SQL."""
        named = {name: self.tables[name] for name in ["daily_forecasts", "risk_assessments"]}
        named.update({
            "locations": self.locations_now,
            "warehouses": self.warehouses_now,
            "cargo_types": self.cargo_now,
            "weather_codes": self.codes,
            "vw_daily_forecast": self.daily,
            "vw_risk_assessments": self.risk_view,
            "vw_warehouse_summary": self.summary,
            "vw_executive_kpis": self.kpis,
        })
        for name, df in named.items():
            df.createOrReplaceTempView(name)
        return sorted(named)


def query_view(spark: SparkSession, root: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL against the reporting views of ``root``, with named parameters (``:name``)."""
    Model(spark, root).register_views()
    return spark.sql(sql, args=params or None)
