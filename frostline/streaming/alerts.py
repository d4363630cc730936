"""Alerts as soon as a landed forecast changes the risk level of a warehouse and cargo pair.

Each micro-batch compares its rows with the last forecast that counted for the
same site and day, and grades both only where they differ.  Those last forecasts
are kept in a table by date, to which every micro-batch adds the site days it
touched, so a batch reads and writes no other dates.

Replays are harmless: a micro-batch depends on earlier ones only, and what it has
finished writing under its number is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions import risk
from frostline.operators import audits, ingest, scoring
from frostline.operators.loading import within_batch_dates
from frostline.plans.model import Model
from frostline.sources.tables import TableStore, by_date
from frostline.streaming.feed import read_landed

#: The score of Low, which a day has before its first forecast.
LEVEL_BEFORE_FIRST = 1
ALERTS, LATEST = "risk_alerts", "latest_graded"
ALERT = "seq long, warehouse_id long, cargo_type_id long, forecast_date date, location_id long, previous_risk_level string, risk_level string, score_change int"
STATE = "location_id long, forecast_date date, seq long, fetched_at timestamp, temp_max_f decimal(5,2), humidity_avg_pct decimal(5,2)"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def counted_forecasts(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows and ``latest`` ones (``old``) that count, in seq order per site and day, each with the one before it.

    A row is outdated, and left out, if an earlier one was fetched later.
    """
    day = Window.partitionBy(*audits.DAY).orderBy("seq", F.desc("old"))
    every = rows.withColumn("old", F.lit(False)).unionByName(latest.withColumn("old", F.lit(True)))
    newest = F.max("fetched_at").over(day.rowsBetween(Window.unboundedPreceding, -1))
    current = every.withColumn("_newest", newest).where("_newest IS NULL OR _newest <= fetched_at").drop("_newest")
    return current.withColumn("before", F.lag(F.struct("temp_max_f", "humidity_avg_pct")).over(day))


def level_changes(counted: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """One row per counted forecast and pair of its site whose level differs from the one before; a first one follows Low."""
    values = F.struct("temp_max_f", "humidity_avg_pct")
    moved = counted.where(~F.col("old") & ~F.coalesce(values.eqNullSafe(F.col("before")), F.lit(False)))
    limits = cargo_now.select("cargo_type_id", F.col("temp_max_f").alias("_temp"), F.col("humidity_max_pct").alias("_humidity"))

    def score(source: str):
        return F.greatest(
            risk.score_exceedance(f"{source}temp_max_f", "_temp"), risk.score_exceedance(f"{source}humidity_avg_pct", "_humidity")
        )

    previous = F.when(F.col("before").isNull(), LEVEL_BEFORE_FIRST).otherwise(score("before."))
    graded = scoring.with_site_pairs(moved, pairs).join(limits, "cargo_type_id").select(
        "seq", "warehouse_id", "cargo_type_id", "forecast_date", "location_id", previous.alias("_previous"), score("").alias("_score")
    )
    label = lambda column: F.get(F.lit(risk.LEVELS), F.col(column))
    return graded.where("_score <> _previous").select(
        "seq", "warehouse_id", "cargo_type_id", "forecast_date", "location_id", label("_previous").alias("previous_risk_level"),
        label("_score").alias("risk_level"), (F.col("_score") - F.col("_previous")).alias("score_change"),
    )


class AlertFeed:
    """The work of each micro-batch, against one store."""

    def __init__(self, store: TableStore, pairs: DataFrame, cargo_now: DataFrame):
        self.store, self.pairs, self.cargo_now = store, pairs, cargo_now

    def _finished(self, name: str, label: str) -> list[str]:
        return [part for part in self.store.parts(name) if part.startswith(f"writes/write={label}")]

    def process(self, responses: DataFrame, batch_id: int) -> None:
        store, label = self.store, f"batch-{batch_id}-"
        rows = audits.first_step_per_response(ingest.forecast_rows(responses)).join(responses.select("seq", "fetched_at").distinct(), "seq")
        rows = rows.select(*_schema(store.spark, STATE).fieldNames()).checkpoint()
        own = self._finished(LATEST, label)
        earlier = store.read(LATEST, _schema(store.spark, STATE), [part for part in store.parts(LATEST) if part not in own])
        touched = within_batch_dates(earlier, rows).join(rows.select(*audits.DAY), audits.DAY, "left_semi")
        counted = counted_forecasts(rows, self._last(touched))
        if not self._finished(ALERTS, label):
            store.append(ALERTS, level_changes(counted, self.pairs, self.cargo_now), label)
        if not own:
            store.append(LATEST, by_date(self._last(counted)), label)

    def _last(self, rows: DataFrame) -> DataFrame:
        names = ["seq", "fetched_at", "temp_max_f", "humidity_avg_pct"]
        return rows.groupBy(*audits.DAY).agg(F.max(F.struct(*names)).alias("_l")).select(*audits.DAY, *[f"_l.{c}" for c in names])

    def alerts(self) -> DataFrame:
        """Every alert raised so far."""
        return self.store.read(ALERTS, _schema(self.store.spark, ALERT))


def start(feed: AlertFeed, landing: str, checkpoint: str, files_per_batch: int | None = None, base_path: str | None = None) -> StreamingQuery:
    """Start the stream over what has landed; it keeps its place in ``checkpoint`` and stops once all is read."""
    stream = read_landed(feed.store.spark, landing, files_per_batch, base_path)
    return stream.writeStream.foreachBatch(feed.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def risk_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses of ``root`` and return the alerts they raise."""
    m, store = Model(spark, root), TableStore.fresh(spark)
    feed = AlertFeed(store, m.pairs, m.cargo_now)
    start(feed, f"{root}/forecast_responses.parque[t]", f"{store.root}/_stream_checkpoint", base_path=root).awaitTermination()
    return feed.alerts()
