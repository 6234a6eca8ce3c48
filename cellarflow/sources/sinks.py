"""Report sinks.

:func:`write_table` is a plain overwrite in any Spark format.  Published
reports go through :class:`ReportStore`, which never clears a report in
place: every run writes new versions of its reports, then commits the run
with one numbered marker file; only one run can take a number.  Readers see, for each report, the version of the
run that committed last, so a run that fails or stops before its commit changes
nothing, and after the commit every report it wrote is new at once.  The
store works on any Hadoop file system through Spark's own file-system API.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cellarflow.session import shared_dir
from cellarflow.sources.filesystem import FileSystem
from cellarflow.sources.readers import CSV_TEXT

REPORT_ROOT_CONF = "spark.cellarflow.reportRoot"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` in format ``fmt`` (CSV gets a header row)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, quoteAll=True, **CSV_TEXT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def slug(name: str) -> str:
    """Folder name of a report: ``Cash Flow`` -> ``cash_flow``."""
    return name.strip().lower().replace(" ", "_")


def default_report_root(spark: SparkSession) -> str:
    """``spark.cellarflow.reportRoot`` when set, else a folder in the cluster's shared folder."""
    root = spark.conf.get(REPORT_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/cellarflow_reports"


class ReportStore:
    """Versioned reports under ``root``: ``<root>/<report>/run=<id>/`` plus ``<root>/_commits/<number>-<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    @staticmethod
    def new_run_id() -> str:
        """Sortable by start time; unique across concurrent runs."""
        return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{slug(name)}/run={run_id}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}"

    def write_version(self, name: str, run_id: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Write one report version (not visible until the run commits)."""
        path = self.version_path(name, run_id)
        write_table(df, path, fmt)
        return path

    def commit(self, run_id: str) -> None:
        """Make every version written by the run visible at once."""
        number = 1 + max((int(c.split("-", 1)[0]) for c in self.fs.children(f"{self.root}/_commits")), default=0)
        while not self.fs.create_new(f"{self.root}/_numbers/{number:012d}"):  # another run is committing under it
            number += 1
        self.fs.touch(f"{self.root}/_commits/{number:012d}-{run_id}")

    def current_run(self, name: str) -> str | None:
        """Run id of the version of report ``name`` that was committed last."""
        written = set(self.fs.children(f"{self.root}/{slug(name)}"))
        runs = (c.split("-", 1)[1] for c in sorted(self.fs.children(f"{self.root}/_commits"), reverse=True))
        return next((run_id for run_id in runs if f"run={run_id}" in written), None)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole new contents of ``name``, commit, and return the rows as stored."""
        run_id = self.new_run_id()
        path = self.write_version(name, run_id, df)
        self.commit(run_id)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """The current version of report ``name``."""
        run_id = self.current_run(name)
        if run_id is None:
            raise FileNotFoundError(f"report {name!r} has never been published under {self.root}")
        return self.spark.read.parquet(self.version_path(name, run_id))
