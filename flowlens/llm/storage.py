"""Written intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.session import fresh_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its running tasks only.  Texts and token ids take far less
    room with zstd than with Parquet's default.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
