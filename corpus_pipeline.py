"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, root), where ``root`` holds the tables of the lake, and returns the
documents it keeps, with the columns of ``documents``; the last returns the packed pieces. ``run``
writes each stage's result to the shared checkpoint folder and reads it back for the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.packing import pack_for_training
from tidewater.llm.phrases import contamination
from tidewater.llm.quality import judge_quality
from tidewater.llm.simhash import near_duplicates
from tidewater.session import scratch_path
from tidewater.sources.lake import load


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge_quality(docs.select("doc_id", "text", F.struct("*").alias("doc")), load(spark, root, "labels")).where("quality.kept").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that many documents repeat; ``n_chars`` follows the text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = drop_repeated_lines(spark, docs.select("doc_id", "text", F.struct(F.lit(0).alias("n_chars"), *others).alias("doc")))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return cleaned.select(*[own[c] if c in own else F.col(f"doc.`{c}`") for c in docs.columns])


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a struct ``doc``, each with a number of its own, ``row``, as ids may be null or repeated.

    The rows are written with their numbers, so that a row has the same one whenever it is read.
    """
    path = scratch_path(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of near-duplicates; null ids come last."""
    rows = with_row_keys(spark, docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    others = near_duplicates(spark, rows.select(order.alias("doc_id"), "doc.text")).where("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(others, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the rows that hold too much benchmark text."""
    rows = with_row_keys(spark, docs)
    found = contamination(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"), load(spark, root, "benchmark")).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = load(spark, root, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
