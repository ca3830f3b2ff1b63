"""Decoding raw landed bytes.

Landed files are UTF-8 except some providers' GBK exports. The charset is
chosen per line from its raw bytes (`is_valid_utf8`), never from text that is
already decoded. GBK decoding needs `spark.sql.legacy.javaCharsets`. Bytes that a
charset can't read become the replacement character instead of ending the job,
which needs `spark.sql.legacy.codingErrorAction`. `ensure_charsets` turns on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_charsets(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def guessed_charset(value: Column) -> Column:
    """`UTF-8` when the bytes are valid UTF-8, else `GBK`."""
    return F.when(F.is_valid_utf8(value), F.lit("UTF-8")).otherwise(F.lit("GBK"))


def decode_auto(value: Column) -> Column:
    return F.when(F.is_valid_utf8(value), F.decode(value, "UTF-8")).otherwise(F.decode(value, "GBK"))


def decode_lines(df: DataFrame, charset: str | None = None, value: str = "value", out: str = "text") -> DataFrame:
    """Adds the decoded `out` text and the `charset` used for each row."""
    ensure_charsets(df.sparkSession)
    if charset:
        return df.withColumn(out, F.decode(F.col(value), charset)).withColumn("charset", F.lit(charset.upper()))
    return df.withColumn(out, decode_auto(F.col(value))).withColumn("charset", guessed_charset(F.col(value)))
