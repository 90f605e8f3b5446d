"""Readers for ledgers and quotes as vendors deliver them: one text file per stock.

A file is named for its stock; what a file name cannot hold is written as
``%`` and the hexadecimal digits of its UTF-8 bytes.  Each file's own header
says which column stands where, so files may order them differently and have
columns that nobody needs.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.expressions import col
from flowlens.sources.tables import INDEX_SCHEMA, QUOTES_SCHEMA, TRADES_SCHEMA

LEDGER_ENDING = "_categorized.csv"
QUOTES_ENDING = "_stock2.csv"
INDEX_FILE = "index_stock.csv"

#: Ledger columns that a file may lack.
OPTIONAL_LEDGER_COLUMNS = ("registration_date",)
#: Headers of quote files and the columns that they fill.
QUOTE_HEADERS = {
    "Date": "quote_date",
    "Opening price": "opening_price",
    "High price": "high_price",
    "Low price": "low_price",
    "Closing price": "closing_price",
    "Average price": "average_price",
    "Total volume": "total_volume",
    "Turnover": "turnover",
    "Trades": "trade_count",
}
#: A quote file whose second line has so many fields or more has its header there, below a line to skip.
WIDE_QUOTES = 12

#: Given a file's first lines as fields, the header among them.
HeaderFinder = Callable[[list[list[str]]], list[str]]


def stock_file(stock: str, ending: str) -> str:
    """The name of a stock's file.  Leading dots and underscores are escaped too, as Spark skips such files."""
    name = re.sub(r'[\x00-\x1f\x7f%/\\:*?"<>|]|^[._]', lambda c: "%%%02X" % ord(c[0]), stock)
    return name + ending


def _first_lines(spark: SparkSession, folder: str, ending: str, count: int) -> dict[str, list[str]]:
    """The first lines of every file in a folder, by file name; read on the driver like Spark's own file list."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.endswith(ending) or name[0] in "._":
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
        try:
            lines = [reader.readLine() for _ in range(count)]
        finally:
            reader.close()
        found[name] = [line for line in lines if line is not None]
    return found


def first_line(lines: list[list[str]]) -> list[str]:
    return lines[0] if lines else []


def first_or_second_line(lines: list[list[str]]) -> list[str]:
    """The header of a quote file, which comes in two layouts."""
    return lines[1] if len(lines) > 1 and len(lines[1]) >= WIDE_QUOTES else first_line(lines)


def read_stock_files(
    spark: SparkSession,
    folder: str,
    ending: str,
    columns: Mapping[str, str],
    separator: str,
    find_header: HeaderFinder = first_line,
    optional: Sequence[str] = (),
    line_breaks: bool = False,
) -> DataFrame:
    """All files of ``folder`` with this ``ending`` as one table of text columns.

    ``columns`` maps headers to the names of the result, which adds ``stock``.
    Empty fields are NULL.  A file without a column that is not ``optional``
    stops the job.  With ``line_breaks`` quoted text may hold line breaks, and
    each file is read by one task; without, large files are read by several.
    """
    lines = _first_lines(spark, folder, ending, 2)
    schema = T.StructType([T.StructField("stock", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns.values()])
    headers = {}
    for name, texts in lines.items():
        header = find_header(list(csv.reader([text.removeprefix("\ufeff") for text in texts], delimiter=separator)))
        missing = [c for c in columns if c not in header and c not in optional]
        if missing:
            raise ValueError(f"{name} has no column {', '.join(missing)}")
        headers[name] = header
    if not headers:
        return spark.createDataFrame([], schema)

    # One row per file: where each column stands in it.
    places = spark.createDataFrame(
        [
            (name, unquote(name.removesuffix(ending)), *(header.index(c) if c in header else None for c in columns))
            for name, header in headers.items()
        ],
        T.StructType(
            [T.StructField("file", T.StringType()), T.StructField("stock", T.StringType())]
            + [T.StructField(f"at_{c}", T.IntegerType()) for c in columns.values()]
        ),
    )
    fields = [f"field{i}" for i in range(max(map(len, headers.values())))]
    # Spark gives the name as part of an address, in which a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    rows = (
        spark.read.schema(", ".join(f"{name} string" for name in fields))
        .options(sep=separator, header=True, quote='"', escape='"', multiLine=line_breaks, pathGlobFilter=f"*{ending}")
        .csv(folder)
        .select(F.array(*fields).alias("fields"), file.alias("file"))
        # As many rows as there are files, a list that the driver holds anyway.
        .join(F.broadcast(places), "file")
    )
    value = {header: F.nullif(F.get("fields", F.col(f"at_{name}")), F.lit("")) for header, name in columns.items()}
    # The reader drops each file's first line; a header below it is still there.
    is_header = reduce(and_, (value[c].eqNullSafe(F.lit(c)) for c in columns if c not in optional))
    return rows.where(~is_header).select("stock", *(value[header].alias(name) for header, name in columns.items()))


def _typed(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in the types of a raw table; what cannot be read is NULL."""
    return texts.select(*(col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields))


def read_ledger_files(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Raw trades from comma-separated ledgers ``{stock}_categorized.csv``."""
    names = {name: name for name in TRADES_SCHEMA.fieldNames() if name != "stock"}
    texts = read_stock_files(
        spark, folder, LEDGER_ENDING, names, ",", optional=OPTIONAL_LEDGER_COLUMNS, line_breaks=line_breaks
    )
    return _typed(texts, TRADES_SCHEMA)


def read_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes from semicolon-separated files ``{stock}_stock2.csv`` in either layout."""
    texts = read_stock_files(spark, folder, QUOTES_ENDING, QUOTE_HEADERS, ";", first_or_second_line)
    return _typed(texts, QUOTES_SCHEMA)


def read_index_file(spark: SparkSession, folder: str) -> DataFrame:
    """The raw market index from the semicolon-separated ``index_stock.csv`` with ``Date`` and ``Close``."""
    rows = spark.read.options(sep=";", header=True).csv(f"{folder}/{INDEX_FILE}")
    return _typed(rows.select(F.col("Date").alias("index_date"), F.col("Close").alias("close")), INDEX_SCHEMA)
