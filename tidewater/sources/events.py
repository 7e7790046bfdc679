"""Reading hourly archives of gzip JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import CURATION_READ_SCHEMA


def read_events(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = CURATION_READ_SCHEMA,
    with_source: bool = False,
) -> DataFrame:
    """Read plain or gzip JSON lines from files, folders or globs.

    With a schema (the default is the narrow one curation needs) no inference pass runs and fields
    missing from a batch read as NULL. ``schema=None`` infers the nested schema from the data.
    Malformed lines become rows of NULLs (permissive mode), which the type filter drops.
    Folders are read recursively and partition directories add no columns, so reading one hour,
    one day or a whole tree gives the same record. ``with_source`` adds ``source_file``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    files = [paths] if isinstance(paths, str) else list(paths)
    df = reader.json(files)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def period_prefix(root: str, year: int, month: int, day: int, hour: int | None = None) -> str:
    """Raw-zone folder of one day or one hour: month and day zero-padded, hour not."""
    prefix = f"{root.rstrip('/')}/year={year:04d}/month={month:02d}/day={day:02d}"
    if hour is not None:
        prefix += f"/hour={hour}"
    return prefix


def filed_in_own_hour() -> Column:
    """Whether a raw event lies in the folder of the hour that its time text names; NULL without a time."""
    year, month, day, tens, ones = (F.substring("created_at", start, n) for start, n in ((1, 4), (6, 2), (9, 2), (12, 1), (13, 1)))
    hour = F.when(tens == "0", ones).otherwise(F.concat(tens, ones))
    folder = F.concat(F.lit("/year="), year, F.lit("/month="), month, F.lit("/day="), day, F.lit("/hour="), hour, F.lit("/"))
    return F.contains("source_file", folder)


def read_period(
    spark: SparkSession,
    root: str,
    year: int,
    month: int,
    day: int,
    hour: int | None = None,
    schema: T.StructType | None = CURATION_READ_SCHEMA,
) -> DataFrame:
    """Read one hour, or one whole day, of the raw tree by listing only that prefix.

    The path's partition keys come back as int columns ``year``, ``month``, ``day`` (and ``hour``),
    taken from the directories, not from the event times inside.
    """
    if hour is not None:
        leaf = period_prefix(root, year, month, day, hour)
        df = read_events(spark, leaf, schema)
        return df.withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(day), "hour": F.lit(hour)})
    prefix = period_prefix(root, year, month, day)
    reader = spark.read.option("mode", "PERMISSIVE").option("basePath", root.rstrip("/"))
    if schema is not None:
        keys = [T.StructField(k, T.IntegerType()) for k in ("year", "month", "day", "hour")]
        reader = reader.schema(T.StructType(schema.fields + keys))
    return reader.json(f"{prefix}/hour=*/*")


def schema_leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every leaf field of a nested schema as (dotted path, type name); list elements as ``element``."""
    out: list[tuple[str, str]] = []

    def walk(dtype: T.DataType, path: str) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dtype, T.ArrayType):
            walk(dtype.elementType, f"{path}.element")
        elif isinstance(dtype, T.MapType):
            walk(dtype.keyType, f"{path}.key")
            walk(dtype.valueType, f"{path}.value")
        else:
            out.append((path, dtype.simpleString()))

    walk(schema, prefix)
    return out


def inferred_schema_report(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Infer the nested schema of an archive and report it leaf by leaf (path, spark_type)."""
    inferred = read_events(spark, paths, schema=None).schema
    rows = schema_leaves(T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"]))
    return spark.createDataFrame(rows, "path string, spark_type string")
