"""Corpus operators: lines and vowel counts, all as JVM expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import line_array, vowel_count


def split_lines(df: DataFrame, text: str = "body", key: str = "text_id") -> DataFrame:
    """One row per line of each non-NULL text: (key, line_no from 1, line without its break)."""
    return df.select(key, F.posexplode(line_array(text)).alias("pos", "line")).select(
        key, (F.col("pos") + 1).alias("line_no"), "line"
    )


def line_vowel_counts(df: DataFrame, text: str = "body", key: str = "text_id") -> DataFrame:
    """Lines with their vowel counts."""
    return split_lines(df, text, key).withColumn("vowels", vowel_count("line"))


def text_vowels(df: DataFrame, text: str = "body", key: str = "text_id") -> DataFrame:
    """Vowels per text; NULL text gives NULL."""
    return df.select(key, vowel_count(text).alias("vowels"))


def corpus_vowel_total(df: DataFrame, text: str = "body") -> DataFrame:
    """Total vowels over a corpus, one row; NULL texts add 0 and no rows give 0.

    A global sum: each task adds its rows, then one small merge (partial and final aggregate).
    """
    return df.agg(F.coalesce(F.sum(vowel_count(text)), F.lit(0).cast("bigint")).alias("vowels"))
