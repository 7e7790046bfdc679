"""Catalog tables: create, replace, overwrite partitions, evolve schemas, merge by key.

These run on Spark's built-in file-source tables (Parquet by default). Each write is a single
Spark job with an atomic commit per job, not the snapshot isolation of a table format; a reader
that runs during a write may see the old files of one partition and the new ones of another.
When the session's catalog is a V2 catalog, ``DataFrame.writeTo`` offers the same operations
natively; the functions here express them with portable DataFrame/SQL calls.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import checkpoint_root, conf_override, hadoop_fs
from tidewater.sinks.parquet import cluster_by


#: Folders made by this process, by table.
_WRITTEN: dict[str, list[str]] = {}


def quote(name: str) -> str:
    """A dotted name with every part in backticks."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, table: str) -> None:
    """Create the table's namespace if it is missing."""
    parts = table.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote('.'.join(parts[:-1]))}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def fresh_location(spark: SparkSession, table: str) -> str:
    """A new folder of the warehouse for one version of a table's files.

    Table folders are never reused, so files left by an earlier session or by a write that failed are
    in nobody's way, and readers of the previous version keep their files.
    """
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}/{uuid.uuid4().hex}"
    _WRITTEN.setdefault(table, []).append(path)
    return path


def _create_sql(table: str, schema: T.StructType, partition_by: Sequence[str], provider: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {quote(table)} ({cols}) USING {provider}"
    return ddl + (" PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")" if partition_by else "")


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    provider: str = "parquet",
) -> bool:
    """Create an empty typed table if it does not exist; an existing table is left untouched.

    Returns True when the table was created. Partitions are identity partitions on the named
    columns; ``properties`` become table properties.
    """
    ensure_namespace(spark, table)
    existed = table_exists(spark, table)
    if existed:
        return False
    ddl = _create_sql(table, schema, partition_by, provider)
    if not is_table_format(provider):
        ddl += f" LOCATION '{fresh_location(spark, table)}'"
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(ddl)
    return True


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Resolve a qualified table name to its DataFrame, also while :func:`replace_table` replaces the table.

    Between two renames a replaced table has no entry under its name; its successor, complete by then, is
    read instead. The same holds after a replacement that was cut off at that point.
    """
    for name in (table, _successor(table), table):
        try:
            return spark.table(name)
        except AnalysisException as e:
            if e.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            missing = e
    raise missing


def _successor(table: str) -> str:
    """Where the next version of a table is prepared."""
    return f"{table}__next"


def describe_layout(spark: SparkSession, table: str) -> tuple[str | None, list[str]]:
    """The table's storage location and partition columns, from one catalog call."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    location = None
    keys: list[str] = []
    in_partitions = False
    for r in rows:
        name, dtype = (r[0] or "").strip(), (r[1] or "").strip()
        if name == "# Partition Information":
            in_partitions = True
            continue
        if in_partitions:
            if name.startswith("# col_name"):
                continue
            if not name or name.startswith("#"):
                in_partitions = False
            else:
                keys.append(name)
        if name == "Location":
            location = dtype
    return location, keys


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return describe_layout(spark, table)[1]


# Spark's built-in file sources; any other provider is treated as a V2 table format.
FILE_SOURCE_PROVIDERS = ("parquet", "orc", "json", "csv", "avro", "text", "hive")


def table_provider(spark: SparkSession, table: str) -> str | None:
    """The table's provider (``parquet``, ``iceberg``, ...), or None when the table is missing."""
    if not table_exists(spark, table):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect():
        if (r[0] or "").strip() == "Provider":
            return (r[1] or "").strip().lower()
    return None


def is_table_format(provider: str | None) -> bool:
    """True for V2 table formats, which take ``writeTo`` and ``MERGE INTO`` natively."""
    return provider is not None and provider not in FILE_SOURCE_PROVIDERS


def conform_to_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by position to a table schema: rename, then cast to the table's types.

    A double becomes the nearest 32-bit float for a float column; text is not trimmed or recased.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def align_by_name(df: DataFrame, schema: T.StructType, allow_missing: bool = True) -> DataFrame:
    """Order ``df``'s columns as ``schema``; absent columns read NULL, type clashes are errors.

    Unlike ``DataFrame.to`` this never casts a value to another type, so an id column cannot
    silently turn from integer to text.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    extra = set(have) - {f.name.lower() for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the table: {sorted(extra)}")
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            if not allow_missing:
                raise ValueError(f"missing column {f.name}")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif src.dataType == f.dataType or isinstance(src.dataType, T.NullType):
            cols.append(F.col(src.name).cast(f.dataType).alias(f.name))
        else:
            raise TypeError(f"column {f.name}: incoming {src.dataType.simpleString()} does not match table {f.dataType.simpleString()}")
    return df.select(*cols)


def add_missing_columns(spark: SparkSession, df: DataFrame, table: str) -> list[str]:
    """Add to ``table`` the columns of ``df`` it lacks; existing columns must keep their types.

    Returns the names added. Rows already in the table read NULL in them.
    """
    current = {f.name.lower(): f for f in spark.table(table).schema.fields}
    added = []
    for f in df.schema.fields:
        existing = current.get(f.name.lower())
        if existing is None:
            added.append(f)
        elif existing.dataType != f.dataType and not isinstance(f.dataType, T.NullType):
            raise TypeError(f"column {f.name}: incoming {f.dataType.simpleString()} conflicts with table {existing.dataType.simpleString()}")
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return [f.name for f in added]


def _norm_uri(uri: str) -> str:
    """``file:/x``, ``file:///x`` and ``/x`` name the same local file; other schemes stay as given."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri


def _reads_location(df: DataFrame, location: str | None) -> bool:
    if not location:
        return False
    loc = _norm_uri(location).rstrip("/") + "/"
    return any(_norm_uri(f).startswith(loc) for f in df.inputFiles())


def _reads_table(spark: SparkSession, df: DataFrame, table: str) -> bool:
    if not table_exists(spark, table):
        return False
    return _reads_location(df, describe_layout(spark, table)[0])


def stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage to the source files."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    provider: str = "parquet",
) -> None:
    """Create or replace a table's rows, schema and partitioning.

    The new version is complete, partitions included, before the catalog gives it the table's name. Until
    then the table is as it was, also after a failure, and readers through :func:`read_table` find one
    version or the other at any moment. ``df`` may read the table itself. The previous files stay for
    readers that still use them; see :func:`remove_old_versions`.
    """
    ensure_namespace(spark, table)
    if is_table_format(provider):
        # Table formats replace atomically, even from a plan that reads the table (not exercised
        # by this package's tests, which run without a table-format runtime).
        v2 = df.writeTo(table).using(provider)
        if partition_by:
            v2 = v2.partitionedBy(*[F.col(c) for c in partition_by])
        v2.createOrReplace()
        return
    location = fresh_location(spark, table)
    cluster_by(df, list(partition_by)).write.format(provider).partitionBy(*partition_by).save(location)
    upcoming, previous = _successor(table), f"{table}__previous"
    if not table_exists(spark, table) and table_exists(spark, upcoming):
        # An earlier replacement was cut off between its two renames.
        spark.sql(f"ALTER TABLE {quote(upcoming)} RENAME TO {quote(table)}")
    for leftover in (upcoming, previous):
        spark.sql(f"DROP TABLE IF EXISTS {quote(leftover)}")
    spark.sql(f"{_create_sql(upcoming, df.schema, partition_by, provider)} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(upcoming)
    existed = table_exists(spark, table)
    if existed:
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(previous)}")
    try:
        spark.sql(f"ALTER TABLE {quote(upcoming)} RENAME TO {quote(table)}")
    except Exception:
        if existed:
            spark.sql(f"ALTER TABLE {quote(previous)} RENAME TO {quote(table)}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {quote(previous)}")


def remove_old_versions(spark: SparkSession, table: str) -> list[str]:
    """Delete the folders of former versions of ``table`` that this process wrote, and return them.

    The current version stays. Call it when no reader of a former version is left.
    """
    current = _norm_uri(describe_layout(spark, table)[0] or "")
    old = [path for path in _WRITTEN.get(table, []) if _norm_uri(path) != current]
    for path in old:
        fs, folder = hadoop_fs(spark, path)
        fs.delete(folder, True)
        _WRITTEN[table].remove(path)
    return old


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    merge_schema: bool = False,
    known_layout: tuple[T.StructType, list[str]] | None = None,
    clustered: bool = False,
) -> list[str]:
    """Replace exactly the partitions present in ``df``; all other partitions keep their rows.

    Columns are aligned to the table by name. With ``merge_schema`` the table first gains the
    columns it lacks (older rows read NULL there); a type clash is an error, never a cast. An
    empty ``df`` changes nothing and rerunning with the same rows gives the same table.
    ``known_layout`` (schema, partition columns) lets a caller that loads many batches from
    outside the table skip the catalog lookups and the check for reading the table itself.
    ``clustered`` rows are written where they are, without a shuffle. Returns the columns added to the table.
    """
    if known_layout is None and is_table_format(table_provider(spark, table)):
        # Table formats overwrite partitions and merge schemas natively (untested here).
        v2 = df.writeTo(table)
        if merge_schema:
            v2 = v2.option("mergeSchema", "true")
        v2.overwritePartitions()
        return []
    added = add_missing_columns(spark, df, table) if merge_schema else []
    if known_layout is not None and not added:
        target, keys = known_layout
        aligned = align_by_name(df, target)
    else:
        target = spark.table(table).schema
        aligned = align_by_name(df, target)
        location, keys = describe_layout(spark, table)
        if not keys and _reads_location(df, location):
            aligned = stage(spark, aligned)
    with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (aligned if clustered else cluster_by(aligned, keys)).write.insertInto(table, overwrite=True)
    return added


def partition_key(keys: Sequence[str]):
    """One string per partition, NULL-safe, built only from partition columns (so it prunes)."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys])


def _partition_key_value(row, keys: Sequence[str]) -> str:
    return "\u0001".join("\u0000" if row[k] is None else str(row[k]) for k in keys)


def merge_by_key(spark: SparkSession, source: DataFrame, table: str, key: str) -> None:
    """Row-level upsert on ``key``: matched rows take the source row, new keys are inserted.

    Copy-on-write at partition granularity. Finding where matched keys live reads only the key
    and partition columns; the touched partitions (those holding a matched row or receiving a
    source row) are then read through a filter on partition columns alone, so untouched
    partitions are pruned at planning time and never read or written. The touched partition
    list is metadata-sized (bounded by the table's partition count). Several source rows for one
    key collapse to one (any of them); all target rows of a matched key are replaced by it. An
    unpartitioned table is rewritten whole, to a new folder that the catalog then points to. Only the
    source is staged, in the shared checkpoint folder; the touched partitions are written once.
    """
    provider = table_provider(spark, table)
    if is_table_format(provider):
        # Table formats merge rows natively (untested here).
        view = f"merge_source_{uuid.uuid4().hex[:12]}"
        source.where(F.col(key).isNotNull()).dropDuplicates([key]).createOrReplaceTempView(view)
        spark.sql(
            f"MERGE INTO {quote(table)} t USING {view} s ON t.`{key}` = s.`{key}` "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )
        spark.catalog.dropTempView(view)
        return
    target = spark.table(table)
    # insertInto binds by position, and key joins move the key column first: every write below
    # re-selects the table's stored column order.
    schema = target.schema
    keys = partition_columns(spark, table)
    src = align_by_name(source, schema).where(F.col(key).isNotNull()).dropDuplicates([key])
    src = stage(spark, src)
    src_keys = src.select(key)
    if not keys:
        _rewrite_whole(spark, table, provider, target.join(src_keys, on=key, how="left_anti").unionByName(src))
        return
    matched_parts = target.select(key, *keys).join(src_keys, on=key, how="left_semi").select(*keys)
    touched = partitions_of(matched_parts.unionByName(src.select(*keys)), keys)
    survivors = target.where(partition_key(keys).isin(touched)).join(src_keys, on=key, how="left_anti")
    _rewrite_partitions(spark, table, keys, touched, survivors.unionByName(src))


def delete_by_key(spark: SparkSession, doomed: DataFrame, table: str, key: str) -> None:
    """Delete the rows of ``table`` whose ``key`` occurs in ``doomed``; rows with a NULL key stay.

    Only partitions that hold such a row are rewritten, as in :func:`merge_by_key`.
    """
    doomed = stage(spark, doomed.select(key).where(F.col(key).isNotNull()).distinct())
    provider = table_provider(spark, table)
    if is_table_format(provider):
        # Table formats delete rows natively (untested here).
        view = f"delete_keys_{uuid.uuid4().hex[:12]}"
        doomed.createOrReplaceTempView(view)
        spark.sql(f"DELETE FROM {quote(table)} WHERE `{key}` IN (SELECT `{key}` FROM {view})")
        spark.catalog.dropTempView(view)
        return
    target = spark.table(table)
    keys = partition_columns(spark, table)
    if not keys:
        _rewrite_whole(spark, table, provider, target.join(doomed, on=key, how="left_anti"))
        return
    touched = partitions_of(target.select(key, *keys).join(doomed, on=key, how="left_semi"), keys)
    survivors = target.where(partition_key(keys).isin(touched)).join(doomed, on=key, how="left_anti")
    _rewrite_partitions(spark, table, keys, touched, survivors)


def partitions_of(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """The partitions that ``rows`` lie in: a list bounded by the table's partition count."""
    return [_partition_key_value(r, keys) for r in rows.select(*keys).distinct().collect()]


def _rewrite_whole(spark: SparkSession, table: str, provider: str, rows: DataFrame) -> None:
    """Give an unpartitioned table new rows, in a new folder that the catalog then points to."""
    location = fresh_location(spark, table)
    rows.select(*spark.table(table).columns).write.format(provider).save(location)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def _rewrite_partitions(spark: SparkSession, table: str, keys: Sequence[str], touched: Sequence[str], rows: DataFrame) -> None:
    """Give the touched partitions new rows; those that none of ``rows`` lies in are dropped."""
    if not touched:
        return
    # A dynamic overwrite may read the table it writes: old files go only when all new ones are complete.
    rewritten = rows.select(*spark.table(table).columns)
    remaining = set(partitions_of(rewritten, keys))
    with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        cluster_by(rewritten, keys).write.insertInto(table, overwrite=True)
    for part in sorted(set(touched) - remaining):
        values = [None if v == "\u0000" else v for v in part.split("\u0001")]
        spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in zip(keys, values))
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)
