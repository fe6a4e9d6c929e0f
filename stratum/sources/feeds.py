"""Parsing delivered feed files, line by line, into typed bronze rows.

A delivered file arrives as rows of ``feed_files`` (one row per line of one
file version).  A file version is ``(file_path, file_size, modified_at)``.
Lines are split on every comma with no quoting, one trailing carriage return
is dropped, an empty field or ``\\N`` is NULL and spaces are kept.  Every line
is checked against its feed's column count, types and widths; a version with
any bad line loads nothing.

All of this is column expressions over the line table, so the work spreads
over every partition of the lines; only per-version counts (one row per file
version) are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .schemas import BRONZE_ORDER, Feed

VERSION_COLUMNS = ("file_path", "file_size", "modified_at")
NULL_MARKER = "\\N"

# Reasons a data line is rejected, in the order they are tested.
REASONS = ("field_count", "not_integer", "bad_date", "too_long")

_INTEGER = r"\A-?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def version_id(path: Column | str = "file_path", modified: Column | str = "modified_at") -> Column:
    """A stable 64-bit id of a file version, used as its bronze partition."""
    return F.xxhash64(F.col(path) if isinstance(path, str) else path,
                      F.col(modified) if isinstance(modified, str) else modified)


def file_name(path: Column | str = "file_path") -> Column:
    """The text after the last '/' of a path."""
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), -1)


def path_matches(feed: Feed, path: Column | str = "file_path") -> Column:
    """Paths of a feed's files: ending in '/<file name>' (the category master may
    also sit at the top level), compared case-sensitively."""
    p = F.col(path) if isinstance(path, str) else path
    cond = p.endswith("/" + feed.file_name)
    if feed.table == "erp_cat_g1v2":
        cond = cond | (p == F.lit(feed.file_name))
    return cond


def distinct_lines(feed_files: DataFrame) -> DataFrame:
    """Lines of every file version once, even when a version was listed twice."""
    return feed_files.dropDuplicates(["file_path", "modified_at", "line_no"])


def fields_of(line: Column | str = "line") -> Column:
    """The comma-separated fields of a line after dropping one trailing CR."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, r"\r\z", ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when((raw == F.lit("")) | (raw == F.lit(NULL_MARKER)), F.lit(None)).otherwise(raw)


def reject_reason(feed: Feed, fields: Column) -> Column:
    """The first reason a line's fields do not fit ``feed``, or NULL when it fits."""
    n = len(feed.columns)
    not_integer = F.lit(False)
    bad_date = F.lit(False)
    too_long = F.lit(False)
    for i, col in enumerate(feed.columns):
        v = _field(fields, i)
        if col.type == "bigint":
            bad = v.isNotNull() & (~v.rlike(_INTEGER) | v.try_cast("bigint").isNull())
            not_integer = not_integer | F.coalesce(bad, F.lit(False))
        elif col.type == "date":
            bad = v.isNotNull() & (~v.rlike(_ISO_DATE) | F.try_to_date(v, "yyyy-MM-dd").isNull())
            bad_date = bad_date | F.coalesce(bad, F.lit(False))
        elif col.width is not None:
            bad = v.isNotNull() & (F.length(v) > col.width)
            too_long = too_long | F.coalesce(bad, F.lit(False))
    return (F.when(F.size(fields) != n, F.lit("field_count"))
             .when(not_integer, F.lit("not_integer"))
             .when(bad_date, F.lit("bad_date"))
             .when(too_long, F.lit("too_long")))


def typed_columns(feed: Feed, fields: Column) -> list[Column]:
    """The feed's columns, cast from a checked line's fields."""
    out = []
    for i, col in enumerate(feed.columns):
        v = _field(fields, i)
        if col.type == "bigint":
            out.append(v.cast("bigint").alias(col.name))
        elif col.type == "date":
            out.append(F.to_date(v, "yyyy-MM-dd").alias(col.name))
        else:
            out.append(v.alias(col.name))
    return out


def checked_lines(feed_files: DataFrame, feed: Feed, by_file_name: bool = False) -> DataFrame:
    """Data lines (line 1 skipped) of a feed's versions with their ``fields``
    and ``reason`` (NULL for good lines).

    ``by_file_name`` matches the feed by the file name after the last '/'
    instead of by path suffix.
    """
    match = (file_name("file_path") == F.lit(feed.file_name)) if by_file_name else path_matches(feed)
    lines = distinct_lines(feed_files.where(match & (F.col("line_no") > 1)))
    fields = fields_of("line")
    return lines.select(*VERSION_COLUMNS, "line_no", "line",
                        fields.alias("fields"),
                        reject_reason(feed, fields).alias("reason"))


def feed_of_path(path: Column | str = "file_path") -> Column:
    """The bronze table a delivered path loads into, or NULL for other files."""
    out = None
    for feed in BRONZE_ORDER:
        cond = path_matches(feed, path)
        out = F.when(cond, F.lit(feed.table)) if out is None else out.when(cond, F.lit(feed.table))
    return out


def all_checked_lines(feed_files: DataFrame) -> DataFrame:
    """Data lines of every feed's versions with ``feed``, ``fields`` and ``reason``, in one pass."""
    feed = feed_of_path("file_path")
    lines = distinct_lines(feed_files.where(feed.isNotNull() & (F.col("line_no") > 1)))
    fields = fields_of("line")
    reason = None
    for f in BRONZE_ORDER:
        cond = F.col("feed") == F.lit(f.table)
        check = reject_reason(f, F.col("fields"))
        reason = F.when(cond, check) if reason is None else reason.when(cond, check)
    with_fields = lines.select(feed.alias("feed"), *VERSION_COLUMNS, "line_no", "line", fields.alias("fields"))
    return with_fields.withColumn("reason", reason)


def version_status(checked: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per file version: data lines and bad lines.

    A partial aggregate per task before the shuffle keeps this cheap even when
    one version holds most of the lines.
    """
    return (checked.groupBy(*extra_keys, *VERSION_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("data_lines"),
                        F.count("reason").alias("bad_lines")))


def parse_good_versions(checked: DataFrame, feed: Feed, versions: DataFrame) -> DataFrame:
    """Typed rows of the lines of ``versions`` (version columns plus ``_version``)."""
    keyed = checked.join(versions.select(*VERSION_COLUMNS), list(VERSION_COLUMNS), "left_semi")
    return keyed.select(*typed_columns(feed, F.col("fields")),
                        version_id().alias("_version"))


def quarantine(feed_files: DataFrame) -> DataFrame:
    """Every bad data line of every distinct version of the six feeds, with its reason.

    One scan and one de-duplicating shuffle serve all six feeds: the feed is
    chosen per line by its file name and the matching check is applied.
    """
    name = file_name("file_path")
    known = name.isin([f.file_name for f in BRONZE_ORDER])
    lines = distinct_lines(feed_files.where(known & (F.col("line_no") > 1)))
    fields = fields_of("line")
    reason = None
    for feed in BRONZE_ORDER:
        cond = name == F.lit(feed.file_name)
        check = reject_reason(feed, fields)
        reason = F.when(cond, check) if reason is None else reason.when(cond, check)
    return (lines.select("file_path", "modified_at", "line_no", "line", reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))
