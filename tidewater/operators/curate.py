"""Curation: filter raw events, flatten the nested record, derive time columns.

Every step is a built-in expression, so Catalyst collapses the whole chain into one projection
over the scan and pushes the type filter into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import parse_event_time, time_columns
from tidewater.schemas import CURATED_FIELD_PATHS, ID_COLUMNS, KEPT_EVENT_TYPES


def keep_types(df: DataFrame, allowed: Iterable[str] = KEPT_EVENT_TYPES, column: str = "type") -> DataFrame:
    """Keep rows whose type is exactly one of ``allowed``; NULL and other spellings are dropped."""
    return df.where(F.col(column).isin(list(allowed)))


def kept(column: str = "type") -> Column:
    """Predicate form of :func:`keep_types`."""
    return F.col(column).isin(list(KEPT_EVENT_TYPES))


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename columns; dotted paths lift nested fields, NULL when any record is NULL."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()]
    return df.select(*cols)


def stringify(df: DataFrame, columns: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """Cast integer ids to base-ten text, keeping NULLs (64-bit values keep every digit)."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def with_time_columns(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Append year, month, day, hour, minute, second and ts derived from a UTC timestamp column."""
    return df.withColumns(time_columns(F.col(column)))


def curated_projection(extra: Mapping[str, str | Column] | None = None) -> dict[str, Column]:
    """The curated record's 17 projected columns as expressions over the raw record."""
    cols: dict[str, Column] = {}
    for name, path in CURATED_FIELD_PATHS.items():
        cols[name] = F.col(path)
        if name == "event_type":
            cols["created_at"] = parse_event_time(F.col("created_at"))
    for name, expr in (extra or {}).items():
        cols[name] = F.col(expr) if isinstance(expr, str) else expr
    return cols


def curate_events(raw: DataFrame, string_ids: bool = False, keep: bool = True, extra: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Raw nested events to the flat 24-column curated record.

    ``keep`` applies the five-type filter first (filter before projecting, so the predicate reaches
    the scan). ``string_ids`` casts the four ids to text, as the catalog table stores them. Rows with
    unparseable times stay, with NULL time columns, and land in the NULL partition.
    """
    df = keep_types(raw) if keep else raw
    out = project(df, curated_projection(extra))
    out = with_time_columns(out)
    if string_ids:
        out = stringify(out)
    return out
