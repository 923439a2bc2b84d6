"""Headered CSV exports that read back exactly.

Quotes are doubled rather than backslash-escaped, missing values are written
as empty unquoted fields and empty text as a quoted empty field, so text such
as a ticker spelled NA, CIKs with leading zeros and titles with commas,
quotes, line breaks or Unicode all survive a round trip. Doubles are written
with full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Stands for quoted empty text while a file is read; control characters keep it apart from real text.
EMPTY_TEXT = "\x00\x01empty\x01\x00"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of headered CSV files; a folder that exists is an error."""
    df.write.options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv_table`` with a declared schema."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS | {"emptyValue": EMPTY_TEXT})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = [field.name for field in schema if isinstance(field.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})
