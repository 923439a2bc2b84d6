"""Company profile documents: the industry code and its description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_FIELDS = T.StructType(
    [
        T.StructField("sic", T.StringType()),
        T.StructField("sicDescription", T.StringType()),
    ]
)


def read_company_profiles(profiles: DataFrame) -> DataFrame:
    """Parse each raw profile document into ``(cik, sic, sic_description)``.

    Only the two fields are parsed. A JSON string is taken exactly (no
    trimming), a JSON number as its digits, a missing key or JSON null as
    null, and a document that is not valid JSON gives nulls. A number is written
    in plain decimal digits, without an exponent or closing zeros.
    """
    # Inside brackets, text after the document is an error or a second item.
    document = F.try_parse_json(F.concat(F.lit("["), F.col("doc"), F.lit("]")))
    alone = document.isNotNull() & F.try_variant_get(document, "$[1]", "variant").isNull()
    parsed = F.when(alone, F.from_json("doc", PROFILE_FIELDS, {"allowSingleQuotes": "false"}))
    number = F.try_variant_get(document, "$[0].sic", "decimal(38,10)")
    quoted = F.schema_of_variant(F.try_variant_get(document, "$[0].sic", "variant")) == "STRING"
    digits = F.regexp_replace(number.cast("string"), r"\.?0*$", "")
    sic = F.when(~alone | quoted | number.isNull(), parsed.getField("sic")).otherwise(digits)
    return profiles.select(
        F.col("cik").cast("bigint").alias("cik"),
        sic.alias("sic"),
        parsed.getField("sicDescription").alias("sic_description"),
    )


def profiles_from_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Profiles stored as one ``CIK<ten digits>.json`` file per company.

    Returns ``(cik, doc)`` rows, the CIK taken from the file name, ready for
    ``read_company_profiles``.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.regexp_extract(F.input_file_name(), r"CIK(\d+)\.json$", 1).cast("bigint").alias("cik"),
        F.col("value").alias("doc"),
    )
