"""Table sinks.

A sink never removes data it did not write itself: writing to a folder that
already exists is refused, unless this same process wrote that folder
earlier, in which case the new result replaces the old one (a rerun of the
same job replaces its output instead of appending to it).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITTEN_HERE: set[str] = set()

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Tasks that meet more folders than this sort the rest of their rows.
OPEN_FILES = 8


def _normalise(path: str) -> str:
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _write_mode(spark: SparkSession, path: str) -> str:
    key = _normalise(path)
    if path_exists(spark, key):
        if key in _WRITTEN_HERE:
            return "overwrite"
        raise FileExistsError(
            f"{path} already exists and was not written by this run; choose a new location"
        )
    return "errorifexists"


@contextmanager
def _open_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open in several folders, instead of sorting all their rows by folder first."""
    before = spark.conf.get(OPEN_FILES_CONF, "0")
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as Parquet at a new location (or replace this run's own)."""
    spark = df.sparkSession
    writer = df.write.mode(_write_mode(spark, path))
    if partition_by:
        with _open_folders(spark):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    _WRITTEN_HERE.add(_normalise(path))
    return path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write comma-separated text with a header line; dates stay year-first."""
    spark = df.sparkSession
    writer = (
        df.write.mode(_write_mode(spark, path))
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    _WRITTEN_HERE.add(_normalise(path))
    return path


def read_back(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read a written table with its known schema (partition values stay strings)."""
    return spark.read.schema(schema).parquet(path).select(*columns)
