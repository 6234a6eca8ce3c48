"""Folder tables that take idempotent increments.

An :class:`IncrementTable` is a folder of increments ``inc=<id>/`` (Parquet,
written by Spark) and one marker per applied increment in ``_applied/``.
Applying an increment whose marker exists changes nothing, so replays after a
restart are harmless; an increment is visible only once its marker is
written, so a write that dies half-way is simply redone.  ``compact`` folds
the applied increments into a base snapshot that records which increments it
covers, so reads stay proportional to the data rather than to its history.

What an increment means is up to the caller: :mod:`cellarflow.streaming.lines`
stores line versions (latest wins) and signed aggregate deltas (summed).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.sources.filesystem import FileSystem


class IncrementTable:
    """A folder of idempotently applied increments with optional compaction.

    With ``partition_by``, rows are stored by these columns, and a filter on them
    reads only their folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.fs = FileSystem(spark, self.path)

    # -- increments

    def applied(self) -> list[str]:
        return self.fs.children(f"{self.path}/_applied")

    def is_applied(self, increment_id: str) -> bool:
        return self.fs.exists(f"{self.path}/_applied/{increment_id}")

    def apply(self, increment_id: str, rows: DataFrame) -> bool:
        """Write one increment unless it was applied before; returns whether it was written."""
        increment_id = str(increment_id)
        if self.is_applied(increment_id):
            return False
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.path}/inc={increment_id}")
        self.fs.touch(f"{self.path}/_applied/{increment_id}")
        return True

    # -- reading

    def _base(self) -> tuple[str | None, set[str]]:
        """Newest committed base snapshot and the increments it covers."""
        for name in sorted(self.fs.children(f"{self.path}/_base"), reverse=True):
            marker = f"{self.path}/_base/{name}/_COVERS"
            if self.fs.exists(marker):
                return f"{self.path}/_base/{name}/data", set(self.fs.read_lines(marker))
        return None, set()

    def pending(self) -> list[str]:
        """Applied increments that no base snapshot covers yet."""
        covered = self._base()[1]
        return [i for i in self.applied() if i not in covered]

    def rows(self) -> DataFrame:
        """Every row of the base and of the applied increments it does not cover."""
        base, covered = self._base()
        return self._rows(base, [i for i in self.applied() if i not in covered])

    def _rows(self, base: str | None, pending: list[str]) -> DataFrame:
        """The base and the listed increments: one multi-path relation, or one each where they are partitioned."""
        increments, bases = [f"{self.path}/inc={i}" for i in pending], [base] if base is not None else []
        if not increments + bases:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*increments, *bases)
        read = [reader.parquet(*bases)] if bases else []
        if increments:
            read.append(reader.option("basePath", self.path).parquet(*increments).drop("inc"))
        return read[0] if len(read) == 1 else read[0].unionByName(read[1])

    def last_applied(self) -> DataFrame:
        """Rows of the newest applied increment (for tables where each increment is a full result)."""
        applied = self.applied()
        if not applied:
            return self.spark.createDataFrame([], self.schema)
        return self._rows(None, [max(applied)])

    def compact(self, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Replace base and increments by ``fold(rows)``; readers switch when the marker lands."""
        base, covered = self._base()
        pending = [i for i in self.applied() if i not in covered]
        ids = sorted(covered | set(pending))
        name = f"{len(ids):012d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/_base/{name}"
        # Fold exactly the listed parts, so increments landing meanwhile stay pending.
        fold(self._rows(base, pending)).write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{target}/data")
        self.fs.write_lines(f"{target}/_COVERS", ids)


def latest_by(key: str, order: str, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold that keeps, per ``key``, the row with the greatest ``order`` (ties are identical rows)."""
    rest = [c for c in columns if c not in (key, order)]

    def fold(df: DataFrame) -> DataFrame:
        newest = F.max(F.struct(order, *rest)).alias("v")
        return df.groupBy(key).agg(newest).select(key, *[F.col(f"v.{c}").alias(c) for c in [order, *rest]]).select(*columns)

    return fold


def summed_by(keys: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold that sums ``measures`` per ``keys``."""

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    return fold
