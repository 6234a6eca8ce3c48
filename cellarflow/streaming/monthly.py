"""Monthly sales sums kept up to date from increments of the history export.

Increments may overlap, come in any order and come again. Each one adds only the
lines that no earlier one had, found by their line numbers alone; sums of earlier
history are never formed again. The sums of an increment are written before its
line numbers: a run that stops in between finds the same lines new when it is
repeated, and the sums already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.functions.expressions import month_start
from cellarflow.operators.history import site_of_warehouse
from cellarflow.sources.history import demand_lines
from cellarflow.streaming.store import IncrementTable, summed_by

KEYS = ["site", "product_family", "size", "month"]
SUMS = "site string, product_family string, size double, month date, cases double, lines bigint"


class MonthlySales:
    """Net cases and lines per site, family, size and month over every increment applied, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 50):
        self.sums = IncrementTable(spark, f"{path.rstrip('/')}/sums", SUMS)
        self.seen = IncrementTable(spark, f"{path.rstrip('/')}/lines", "line_id bigint")
        self.compact_after = compact_after

    def apply(self, increment_id: str, raw: DataFrame) -> None:
        """Add an increment of raw export rows; one that was applied before changes nothing."""
        if self.seen.is_applied(increment_id):
            return
        lines = demand_lines(raw)
        if self.seen.applied():
            # Line numbers rise from export to export, so few stored files reach into the increment's range.
            low, high = lines.agg(F.min("line_id"), F.max("line_id")).first()
            lines = lines.join(self.seen.rows().where(F.col("line_id").between(low, high)), "line_id", "left_anti")
        monthly = lines.groupBy("warehouse", "product_family", "size", month_start(F.col("delivery_date")).alias("month")).agg(F.sum("cases_sold").alias("cases"), F.count("*").alias("lines"))
        by_site = monthly.select(F.explode(site_of_warehouse()).alias("site"), *KEYS[1:], "cases", "lines").where(F.col("site").isNotNull())
        self.sums.apply(increment_id, summed_by(KEYS, ["cases", "lines"])(by_site))
        self.seen.apply(increment_id, lines.select("line_id").repartitionByRange("line_id").sortWithinPartitions("line_id"))
        if len(self.sums.pending()) > self.compact_after:
            self.sums.compact(summed_by(KEYS, ["cases", "lines"]))
            self.seen.compact(lambda ids: ids.repartitionByRange("line_id").sortWithinPartitions("line_id"))

    def totals(self) -> DataFrame:
        """The sums over all increments so far; a month whose returns cancel its sales keeps its row."""
        return summed_by(KEYS, ["cases", "lines"])(self.sums.rows())
