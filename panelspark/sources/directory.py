"""Ticker directory: one row per listed ticker, in directory order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions import pad_identifier

DIRECTORY_ENTRY = T.StructType(
    [
        T.StructField("cik_str", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)


def read_ticker_directory(directory: DataFrame) -> DataFrame:
    """Directory rows with the CIK as given and as ten-digit text.

    Tickers and titles are kept byte for byte; a CIK listed under several
    tickers keeps all of them.
    """
    return directory.select(
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.col("cik_str").cast("bigint").alias("cik"),
        pad_identifier("cik_str").alias("cik_padded"),
        "ticker",
        "title",
    )


def pad_cik(directory: DataFrame) -> DataFrame:
    """Every directory CIK rendered as zero-padded ten-digit text."""
    return directory.select(
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.col("cik_str").cast("bigint").alias("cik_str"),
        pad_identifier("cik_str").alias("cik_padded"),
    )


def directory_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Parse the index-keyed JSON object form ``{"0": {cik_str, ticker, title}, ...}``.

    Each file holds one object; its keys become ``ordinal``. The result has the
    columns of the directory table, so ``read_ticker_directory`` applies.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(
        F.explode(F.from_json("value", T.MapType(T.StringType(), DIRECTORY_ENTRY))).alias(
            "key", "entry"
        )
    )
    return entries.select(
        F.col("key").cast("bigint").alias("ordinal"),
        "entry.cik_str",
        "entry.ticker",
        "entry.title",
    )
