"""Curation jobs: raw hourly archives to a Parquet dataset or to the catalog table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import parse_event_time
from tidewater.operators.curate import curate_events, kept
from tidewater.schemas import CURATED_COLUMNS, CURATION_READ_SCHEMA, PARTITION_KEYS, curated_schema
from tidewater.session import hadoop_fs, pin_utc
from tidewater.sinks.parquet import append_parquet, cluster_by
from tidewater.sinks.tables import add_missing_columns, delete_by_key, ensure_namespace, ensure_table, overwrite_partitions, partition_columns, partition_key, partitions_of
from tidewater.sources.events import filed_in_own_hour, read_events

# Properties of the curated catalog table: Parquet data files, and acceptance of incoming
# schemas with extra columns (honoured by table formats; built-in tables evolve through
# ``overwrite_partitions(merge_schema=True)``).
CURATED_TABLE_PROPERTIES = {"write.format.default": "parquet", "write.spark.accept-any-schema": "true"}


def curate_in_place(raw: DataFrame, curate: Callable[[DataFrame], DataFrame] = curate_events) -> DataFrame:
    """Curated rows clustered by event hour, of which only those in another hour's archive file are shuffled.

    An archive file mostly holds events of its own hour, so the task that reads these can write them. Late
    rows, and all rows of files outside hour folders, move to their hour. The files are read twice for this.
    ``raw`` comes from :func:`read_events` with its ``source_file``.
    """
    at_home = F.coalesce(filed_in_own_hour(), F.lit(False))
    return curate(raw.where(at_home)).unionByName(cluster_by(curate(raw.where(~at_home)), PARTITION_KEYS))


def curate_to_parquet(spark: SparkSession, source: str | Sequence[str], destination: str) -> None:
    """Raw gzip JSON archives to an hour-partitioned Parquet dataset, by append.

    Reads with the explicit raw schema (no inference pass), keeps the five curated types, flattens
    the record with integer ids and appends under ``year/month/day/hour`` of the event time.
    Running it twice over the same files doubles the rows.
    """
    pin_utc(spark)
    raw = read_events(spark, source, with_source=True)
    append_parquet(curate_in_place(raw), destination, clustered=True)


def curate_with_payload(spark: SparkSession, source: str | Sequence[str], destination: str) -> None:
    """As :func:`curate_to_parquet`, with each event's whole payload in a 25th column, ``payload``.

    The payload is read and stored as a variant, which holds any record: fields that no schema here knows
    are kept, also those that first appear in a later file.
    """
    pin_utc(spark)
    schema = T.StructType([T.StructField("payload", T.VariantType()) if f.name == "payload" else f for f in CURATION_READ_SCHEMA.fields])
    known = {f: F.try_variant_get("payload", f"$.{f}", "bigint").alias(f) for f in ("push_id", "distinct_size")}
    language = F.try_variant_get("payload", "$.pull_request.base.repo.language", "string").alias("language")
    nested = F.struct(*known.values(), F.struct(F.struct(F.struct(language).alias("repo")).alias("base")).alias("pull_request"))
    raw = read_events(spark, source, schema, with_source=True).withColumns({"whole": F.col("payload"), "payload": nested})
    curated = curate_in_place(raw, lambda rows: curate_events(rows, extra={"payload": "whole"}))
    append_parquet(curated, destination, clustered=True)


def payload_details(curated: DataFrame) -> DataFrame:
    """Fields that reports take from the stored payloads: null where a payload lacks them."""

    def field(path: str, kind: str = "string"):
        return F.try_variant_get("payload", f"$.{path}", kind)

    return curated.select(
        "event_id",
        field("action").alias("action"),
        field("ref").alias("ref"),
        field("number", "bigint").alias("number"),
        field("pull_request.id", "bigint").alias("pull_request_id"),
        field("pull_request.title").alias("title"),
        field("pull_request.head.repo.language").alias("head_language"),
        F.array_size(field("commits", "array<variant>")).alias("listed_commits"),
    )


def payload_schemas(curated: DataFrame) -> DataFrame:
    """Per event type, the fields that its stored payloads have, as a type."""
    return curated.groupBy("event_type").agg(F.schema_of_variant_agg("payload").alias("payload_schema"))


def kept_events_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Rows per event hour and type, counted from a written curated dataset.

    The NULL partition (unparseable or missing times) forms groups with NULL keys.
    """
    df = spark.read.parquet(dataset)
    return df.groupBy(*PARTITION_KEYS, "event_type").agg(F.count(F.lit(1)).alias("n"))


def ensure_event_table(spark: SparkSession, table: str, properties: Mapping[str, str] | None = None) -> bool:
    """Create the 23-column curated table (string ids, no ts) partitioned by event hour, if missing."""
    return ensure_table(
        spark,
        table,
        curated_schema(T.StringType(), with_ts=False),
        partition_by=PARTITION_KEYS,
        properties=dict(CURATED_TABLE_PROPERTIES if properties is None else properties),
    )


def curate_batch_for_table(raw: DataFrame) -> DataFrame:
    """Curated rows as the catalog table stores them: string ids, plus ts."""
    return curate_events(raw, string_ids=True).select(*CURATED_COLUMNS)


def curate_to_table(spark: SparkSession, source: str | Sequence[str], table: str) -> None:
    """Load raw archives into the catalog table, replacing exactly the hour partitions touched.

    Creates the table if missing, adds ``ts`` by schema evolution on the first load (older rows
    read NULL) and overwrites partitions dynamically, so a rerun changes nothing. A late row in a
    later hour's file replaces its whole event-hour partition: load whole partitions together.
    """
    pin_utc(spark)
    ensure_event_table(spark, table)
    batch = curate_in_place(read_events(spark, source, with_source=True), curate_batch_for_table)
    overwrite_partitions(spark, batch, table, merge_schema=True, clustered=True)


def read_curated_table(spark: SparkSession, table: str) -> DataFrame:
    """The table in curated column order (the catalog moves partition columns last)."""
    df = spark.table(table)
    return df.select(*[c for c in CURATED_COLUMNS if c in df.columns])


def erase_marked_accounts(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Delete from the curated table every event of accounts that mark themselves as automation.

    Such an account carries a name ending in exactly ``[bot]`` in any raw event or stored row; all its
    rows go, whatever name they carry. Rows without an account id stay.
    """
    named = raw.select(F.col("actor.id").cast("string").alias("user_id"), F.col("actor.login").alias("user_name"))
    named = named.unionByName(spark.table(table).select("user_id", "user_name"))
    delete_by_key(spark, named.where(F.endswith("user_name", F.lit("[bot]"))), table, key="user_id")


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept rows split into curated rows with an event time, and a quarantine of the rest.

    The quarantine keeps id, archive path and the raw time text, with reason ``missing_time``
    (NULL text) or ``bad_time`` (text that is not exactly the archive format).
    """
    keep = raw.where(kept())
    t = parse_event_time(F.col("created_at"))
    good = curate_events(keep.where(t.isNotNull()), keep=False)
    quarantine = keep.where(t.isNull()).select(
        F.col("id").alias("event_id"),
        F.col("archive_path"),
        F.col("created_at").alias("created_at_text"),
        F.when(F.col("created_at").isNull(), F.lit("missing_time")).otherwise(F.lit("bad_time")).alias("reason"),
    )
    return good, quarantine


def curate_with_quarantine(spark: SparkSession, raw: DataFrame, curated_path: str, quarantine_table: str) -> DataFrame:
    """Curate rows with a valid time into a Parquet dataset and set the others aside in a table.

    The two outputs partition the kept rows by one predicate (event time NULL or not), so every
    kept row lands in exactly one of them. Returns the quarantine table.
    """
    pin_utc(spark)
    good, quarantine = split_quarantine(raw)
    append_parquet(good, curated_path)
    ensure_namespace(spark, quarantine_table)
    quarantine.write.mode("append").format("parquet").saveAsTable(quarantine_table)
    return spark.table(quarantine_table)


def _marker_name(path: str) -> str:
    return hashlib.sha1(path.encode("utf-8")).hexdigest() + ".committed"


def committed_files(spark: SparkSession, log_dir: str) -> set[str]:
    """Marker names of files whose table load has committed (the log holds one marker per file)."""
    fs, p = hadoop_fs(spark, log_dir)
    if not fs.exists(p):
        return set()
    return {s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".committed")}


def load_files_in_order(
    spark: SparkSession,
    files: Sequence[str],
    table: str,
    log_dir: str,
    stop_after: int | None = None,
    at_once: int = 16,
) -> int:
    """Load archive files into the table in the given (hour) order, resumably.

    Each file is one load: curate it and replace the partitions it touches. ``at_once`` neighbouring files
    are read and curated at the same time, then loaded in order. Where several of them touch a partition,
    only the last one writes it, so the table is as after loading them one by one. When all of them are committed, an empty marker
    named for each file is created in ``log_dir``. A restart skips files with a marker and resumes at the
    first unfinished one; loads interrupted before their markers are simply redone, which is safe because
    partition overwrite is idempotent. ``stop_after`` ends the run after that many loads (to pause a
    backfill). Returns the number of files loaded in this run.
    """
    pin_utc(spark)
    ensure_event_table(spark, table)
    done = committed_files(spark, log_dir)
    fs, log_path = hadoop_fs(spark, log_dir)
    fs.mkdirs(log_path)
    jvm = spark.sparkContext._jvm
    waiting = [path for path in files if _marker_name(path) not in done][:stop_after]
    if not waiting:
        return 0
    # Every batch has the same schema: evolve the table once, then reuse its layout.
    add_missing_columns(spark, curate_batch_for_table(read_events(spark, waiting[0])), table)
    keys = partition_columns(spark, table)
    layout = (spark.table(table).schema, keys)

    def read(path: str) -> tuple[DataFrame, set[str]]:
        batch = curate_batch_for_table(read_events(spark, path)).persist()
        return batch, set(partitions_of(batch, keys))

    def load(batch: DataFrame, partitions: set[str]) -> None:
        if partitions:
            overwrite_partitions(spark, batch.where(partition_key(keys).isin(sorted(partitions))), table, known_layout=layout)
        batch.unpersist()

    with ThreadPoolExecutor(at_once) as pool:
        for first in range(0, len(waiting), at_once):
            together = waiting[first : first + at_once]
            batches = list(pool.map(read, together))
            # Writes to one table would disturb each other, so they run one after another.
            for i, (batch, touched) in enumerate(batches):
                load(batch, touched.difference(*[later for _, later in batches[i + 1 :]]))
            for path in together:
                fs.create(jvm.org.apache.hadoop.fs.Path(log_path, _marker_name(path)), True).close()
    return len(waiting)
