"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellarflow.session import run_dir

#: Folders written since each open :func:`scratch` began.
_written: list[list[str]] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read again: later steps neither repeat its work nor need its executors."""
    path = run_dir(df.sparkSession, purpose)
    if _written:
        _written[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored within at the end; what is needed longer must be stored outside."""
    _written.append([])
    try:
        yield
    finally:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, _written.pop()):
            path.getFileSystem(conf).delete(path, True)
