"""Current invoice lines and sales kept up to date from a stream of line changes.

Changes arrive late, repeated, as later versions or as deletions.  Each
micro-batch (or increment) is reduced to the latest version per line and
merged into :class:`CurrentLines` by last-writer-wins on ``modified_at``;
deleted versions stay as tombstones so an older version can never return.
The merge is commutative and idempotent, so splits, order and replays do not
change the outcome.

Aggregates over the current lines are kept by retraction: for every line a
batch changes, the aggregate receives the new version's contribution and the
negated contribution of the version it replaces, as one signed increment.
Only the changed lines are looked up, never the whole state re-aggregated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.operators.lines import CURRENT_LINE_COLUMNS, latest_versions
from cellarflow.streaming.store import IncrementTable, latest_by, summed_by

VERSION_COLUMNS = ["line_id", "modified_at", "is_deleted", "product_id", "item_name", "warehouse", "cases_sold", "delivery_date"]
VERSION_SCHEMA = (
    "line_id bigint, modified_at timestamp, is_deleted boolean, product_id bigint, item_name string, "
    "warehouse string, cases_sold double, delivery_date date"
)
#: Consecutive line numbers whose versions are stored together; a batch reads only the parts that its lines are in.
PART_LINES = 1 << 22


class CurrentLines:
    """Latest version of every line seen, tombstones included, in an increment folder."""

    def __init__(self, spark: SparkSession, path: str, part_lines: int = PART_LINES):
        self.table = IncrementTable(spark, path, VERSION_SCHEMA + ", part bigint", ("part",))
        self.part = F.floor(F.col("line_id") / part_lines)

    def stored(self, lines: DataFrame) -> DataFrame:
        """Latest stored version of each of some ``lines``; other parts of the table are not read."""
        parts = [r[0] for r in lines.select(self.part).distinct().collect()]
        near = self.table.rows().where(F.col("part").isin(parts))
        return latest_versions(near.join(lines.select("line_id"), "line_id", "left_semi")).select(*VERSION_COLUMNS)

    def versions(self) -> DataFrame:
        """Latest version per line, deleted ones included."""
        return latest_versions(self.table.rows()).select(*VERSION_COLUMNS)

    def current(self) -> DataFrame:
        """One row per line whose latest version is not deleted."""
        return self.versions().where(~F.col("is_deleted")).select(*CURRENT_LINE_COLUMNS)

    def merge(self, increment_id: str, changes: DataFrame) -> bool:
        """Merge one increment of line versions; a replayed increment changes nothing."""
        return self.table.apply(increment_id, latest_versions(changes).select(*VERSION_COLUMNS, self.part.alias("part")))

    def compact(self) -> None:
        self.table.compact(latest_by("line_id", "modified_at", [*VERSION_COLUMNS, "part"]))


@dataclass
class LineAggregate:
    """A sum over current lines kept by signed increments.

    ``contribution`` maps line versions to rows of ``keys`` and ``measures``;
    it must be a row-wise projection or filter, so negating it retracts a
    version exactly.
    """

    table: IncrementTable
    keys: list[str]
    measures: list[str]
    contribution: Callable[[DataFrame], DataFrame]

    def delta(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        plus = self.contribution(added.where(~F.col("is_deleted")))
        minus = self.contribution(removed.where(~F.col("is_deleted"))).select(
            *self.keys, *[(-F.col(m)).alias(m) for m in self.measures]
        )
        return summed_by(self.keys, self.measures)(plus.unionByName(minus))

    def totals(self) -> DataFrame:
        """Current sums per key."""
        return summed_by(self.keys, self.measures)(self.table.rows())

    def compact(self) -> None:
        self.table.compact(summed_by(self.keys, self.measures))


class LineChangeProcessor:
    """Applies increments of line changes to the current lines and to any aggregates over them."""

    def __init__(self, lines: CurrentLines, aggregates: list[LineAggregate] = ()):
        self.lines = lines
        self.aggregates = list(aggregates)

    def apply(self, increment_id: str, changes: DataFrame) -> None:
        increment_id = str(increment_id)
        self._catch_up()
        winners = latest_versions(changes).select(*VERSION_COLUMNS)
        pending = [a for a in self.aggregates if not a.table.is_applied(increment_id)]
        if pending and not self.lines.table.is_applied(increment_id):
            stored = self.lines.stored(winners)
            w, s = winners.alias("w"), stored.alias("s")
            pairs = w.join(s, F.col("w.line_id") == F.col("s.line_id"), "left")
            newer = F.col("s.modified_at").isNull() | (F.col("w.modified_at") > F.col("s.modified_at"))
            added = pairs.where(newer).select("w.*")
            removed = pairs.where(newer & F.col("s.modified_at").isNotNull()).select("s.*")
            for agg in pending:
                # Aggregates go first: a replay after a stop recomputes the same delta
                # against the same (not yet merged) line state.
                agg.table.apply(increment_id, agg.delta(added, removed))
        self.lines.merge(increment_id, winners)

    def _catch_up(self) -> None:
        """Build an aggregate that is new to a folder of stored lines from those lines."""
        if not self.lines.table.applied():
            return
        for agg in self.aggregates:
            if not agg.table.applied():
                versions = self.lines.versions()
                agg.table.apply("stored", agg.delta(versions, versions.limit(0)))

    def foreach_batch(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function keyed by the stream's batch id (zero-padded so ids sort)."""

        def run(batch: DataFrame, batch_id: int) -> None:
            self.apply(f"{batch_id:012d}", batch)

        return run


# ---------------------------------------------------------------- contributions


SOLD_DAY = ["delivery_date", "warehouse", "product_id", "item_name"]


def daily_contribution(v: DataFrame) -> DataFrame:
    """Per-line share of the daily sales: positive cases with a delivery date, and one line."""
    kept = v.where((F.col("cases_sold") > 0) & F.col("delivery_date").isNotNull())
    return kept.select(*SOLD_DAY, F.col("cases_sold").alias("cases"), F.lit(1).cast("bigint").alias("lines"))


def daily_aggregate(spark: SparkSession, path: str) -> LineAggregate:
    """Cases and lines sold by delivery day, which do not depend on any report date."""
    schema = "delivery_date date, warehouse string, product_id bigint, item_name string, cases double, lines bigint"
    return LineAggregate(IncrementTable(spark, path, schema), SOLD_DAY, ["cases", "lines"], daily_contribution)
