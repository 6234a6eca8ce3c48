"""Structured Streaming jobs over the landed exports.

Every job reads its sources with ``readStream`` and a declared schema,
keeps its progress in a checkpoint under its state folder, and writes through
``foreachBatch`` into increment tables keyed by the batch id, so a batch that
is run again after a stop writes nothing twice.  ``availableNow`` processes
whatever has landed and stops; a scheduler reruns the job as files arrive,
and each rerun resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.functions.expressions import aging_bucket, month_start
from cellarflow.operators import ledger
from cellarflow.operators.lines import product_codes
from cellarflow.operators.velocity import coded_partials, trailing_sales_by_site
from cellarflow.sources.filesystem import FileSystem
from cellarflow.sources.history import clean_history, complete_rows, quarantined_history
from cellarflow.sources.readers import table_path
from cellarflow.sources.schemas import SOURCES
from cellarflow.streaming.lines import CurrentLines, LineChangeProcessor, daily_aggregate
from cellarflow.streaming.store import IncrementTable

#: A table with more increments than this is compacted at the end of a run.
COMPACT_AFTER = 50


def stream_source(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of folder ``root`` as a file stream; new files landing in it are picked up.

    A table stored as one file is watched through a glob that matches just
    that file name (a file stream needs a folder or a pattern).
    """
    path = table_path(root, name)
    if not FileSystem(spark, path).is_dir(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(fn)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- invoice lines


class LineStreams:
    """Current lines and daily sales, kept by one stream with one checkpoint.

    Neither depends on a report date: trailing sales for any date are summed
    from the daily sales when they are read. Every job on a state folder thus
    resumes where the last one stopped, whichever of the results it is after.
    """

    def __init__(self, spark: SparkSession, state_dir: str, compact_after: int = COMPACT_AFTER):
        self.state_dir = state_dir.rstrip("/")
        self.compact_after = compact_after
        self.lines = CurrentLines(spark, f"{self.state_dir}/lines")
        self.daily = daily_aggregate(spark, f"{self.state_dir}/daily")

    def run(self, stream: DataFrame) -> None:
        """Process every landed change; many small increments are then folded into one snapshot."""
        _run(stream, LineChangeProcessor(self.lines, [self.daily]).foreach_batch(), f"{self.state_dir}/_checkpoint/lines")
        for kept in (self.lines, self.daily):
            if len(kept.table.pending()) > self.compact_after:
                kept.compact()

    def trailing_sales(self, products: DataFrame, as_of: Column) -> DataFrame:
        """Trailing sales per (product code, warehouse) over the current lines, for any report date."""
        days = self.daily.totals().where(F.col("lines") > 0).withColumnRenamed("cases", "cases_sold")
        return trailing_sales_by_site(coded_partials(days, products, as_of))

    def daily_sales(self, products: DataFrame) -> DataFrame:
        """Cases and lines per (delivery day, warehouse, product code) over the current lines."""
        coded = self.daily.totals().join(product_codes(products), "product_id", "inner")
        return (
            coded.groupBy("delivery_date", "warehouse", "product_code")
            .agg(F.sum("cases").alias("cases"), F.sum("lines").alias("lines"))
            .where(F.col("lines") > 0)
        )


# ---------------------------------------------------------------- sales history


HISTORY_SCHEMA = (
    "line_id bigint, product_family string, size double, warehouse string, is_sample string, delivery_date date, "
    "cases_sold double, customer_name string, invoice_number string, item_description string"
)
QUARANTINE_SCHEMA = "line_id bigint, field string, raw_value string"


class HistoryIngest:
    """Typed history and quarantine fed from landed history files.

    Repeats are dropped by a streaming ``dropDuplicates`` on ``line_id``,
    whose state lives in the checkpoint, so a line id passes once across
    batches and restarts. With sessions from :func:`cellarflow.session.build_session`
    that state is on disk, not in the executors' memory.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.clean = IncrementTable(spark, f"{self.state_dir}/history", HISTORY_SCHEMA)
        self.quarantine = IncrementTable(spark, f"{self.state_dir}/quarantine", QUARANTINE_SCHEMA)

    def run(self, raw_stream: DataFrame) -> None:
        once = complete_rows(raw_stream).dropDuplicates(["line_id"])

        def write(batch: DataFrame, batch_id: int) -> None:
            self.clean.apply(f"{batch_id:012d}", clean_history(batch))
            self.quarantine.apply(f"{batch_id:012d}", quarantined_history(batch))

        _run(once, write, f"{self.state_dir}/_checkpoint")
        for table in (self.clean, self.quarantine):
            if len(table.pending()) > COMPACT_AFTER:
                table.compact(lambda rows: rows)


# ---------------------------------------------------------------- cash flow


CASH_FLOW_STATE_SCHEMA = "type string, due_month date, balance decimal(28,2)"


class CashFlowStream:
    """Open balances by due month, kept by a streaming aggregation over the three ledgers.

    Ledger records are single versions, so a running sum per (type, due month)
    in Spark's state store is exact; each batch writes the complete (small)
    table of totals, and the newest one is current. Overdue months are folded
    when the report is read, so the report date may change between runs.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.totals = IncrementTable(spark, f"{self.state_dir}/totals", CASH_FLOW_STATE_SCHEMA)

    def run(self, ar: DataFrame, ap: DataFrame, po: DataFrame) -> None:
        entries = ledger.ledger_entries(ledger.open_receivables(ar), ledger.open_payables(ap), ledger.open_purchase_orders(po))
        totals = entries.groupBy("type", month_start(F.col("due_date")).alias("due_month")).agg(F.sum(F.col("balance").cast("decimal(18,2)")).alias("balance"))

        def write(batch: DataFrame, batch_id: int) -> None:
            self.totals.apply(f"{batch_id:012d}", batch)

        _run(totals, write, f"{self.state_dir}/_checkpoint", output_mode="complete")

    def report(self, as_of: Column) -> DataFrame:
        """The cash-flow report for a date over everything processed so far."""
        buckets = self.totals.last_applied().withColumn("bucket", aging_bucket(F.col("due_month"), as_of, 2))
        return ledger.ledger_order(ledger.aging_by_month(buckets))
