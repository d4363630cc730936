"""Continuous loading of landed forecast responses with Structured Streaming.

Landed responses are read as a file stream, in landing order, and every
micro-batch runs the incremental load through ``foreachBatch``:

1. type the batch's responses (first landing per site and date),
2. write the forecast-stage check report for the batch,
3. add placeholder weather codes,
4. append the site days not stored yet, with new ids,
5. grade and append every stored day that has no assessment yet.

No state is kept beyond the stream checkpoint and the tables themselves: the
append steps are anti-joins against what is stored, so replaying a
micro-batch after a failure adds nothing twice, and a batch that stopped
between steps 4 and 5 is completed by step 5 of the replay.  No watermark is
used, since a late but unseen day must still be accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.operators import quality
from frostline.plans import loads
from frostline.sources import schemas
from frostline.sources.tables import TableStore

REPORTS = "feed_check_reports"


class ForecastFeed:
    """The per-micro-batch load of the forecast stream against one store.

    ``warehouses_now``, ``cargo_now`` and ``bridge`` are the current dimension
    rows used for grading; ``locations`` names the requested sites and ``columns`` those
    that the landed files hold.
    """

    def __init__(
        self,
        store: TableStore,
        locations: DataFrame,
        warehouses_now: DataFrame,
        cargo_now: DataFrame,
        bridge: DataFrame,
        columns: list[str],
    ):
        self.store = store
        self.locations = locations
        self.warehouses_now = warehouses_now
        self.cargo_now = cargo_now
        self.bridge = bridge
        self.columns = columns

    def write_report(self, report: DataFrame, batch_id: int) -> None:
        """The batch's check report, overwritten on replay so each batch has exactly one."""
        target = f"{self.store.root}/{REPORTS}/batch_id={batch_id}"
        report.write.mode("overwrite").parquet(target)

    def land(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Steps 1-4: typed batch, report, placeholder codes and new forecast days."""
        rows, batch = loads.typed_batch(responses)
        self.write_report(quality.forecast_gate_report(responses, self.locations, rows, self.columns), batch_id)
        loads.add_placeholder_codes(self.store, batch)
        written, _, _ = loads.append_forecasts(self.store, batch)
        return written

    def grade(self) -> DataFrame:
        """Step 5: assessments for every stored day without any."""
        return loads.append_assessments(self.store, self.warehouses_now, self.cargo_now, self.bridge)

    def process(self, responses: DataFrame, batch_id: int) -> None:
        self.land(responses, batch_id)
        self.grade()

    def reports(self) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.store.root}/{REPORTS}")


def read_landed(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                base_path: str | None = None) -> DataFrame:
    """Landed responses as a stream, with the declared schema (files are taken in landing order).

    ``landing`` is a folder or a glob of landed files; ``base_path`` is needed
    when it names single files rather than folders.
    """
    reader = spark.readStream.schema(schemas.FORECAST_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(landing)


def start(
    feed: ForecastFeed,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` drains what has landed and stops."""
    stream = read_landed(feed.store.spark, landing, files_per_batch, base_path)
    writer = stream.writeStream.foreachBatch(feed.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_for_source(store: TableStore, source) -> ForecastFeed:
    """A feed graded with the current seed rows of a source folder."""
    from frostline.operators import seeds

    return ForecastFeed(
        store,
        source.locations,
        seeds.current_warehouses(source.warehouses),
        seeds.current_cargo(source.cargo_types),
        source.warehouse_cargo,
        source.columns(quality.RESPONSES),
    )


def appended_forecasts(store: TableStore) -> DataFrame:
    """Forecast days that were appended to the store and not merged into a new version since."""
    appends = [part for part in store.parts("daily_forecasts") if part.startswith("writes/")]
    return store.read("daily_forecasts", parts=appends)


def forecast_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the forecast stream over the landed responses of ``root`` until drained.

    Returns the forecast days it appended.  The landed table is read as the
    stream's source folder.  All files that have landed form one micro-batch, so
    that the order of landing is that of ``seq``, whatever times the files have.
    """
    from frostline.sources.tables import Tables

    source = Tables(spark, root)
    store = TableStore.fresh(spark, source=root)
    feed = feed_for_source(store, source)
    # A glob naming just the landed table: the stream source then takes the
    # folder as its base path instead of the file itself.
    query = start(feed, f"{root}/forecast_responses.parque[t]", f"{store.root}/_stream_checkpoint", base_path=root)
    query.awaitTermination()
    return appended_forecasts(store).select(*[f.name for f in schemas.DAILY_FORECASTS.fields])

