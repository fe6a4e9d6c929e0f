"""Bronze layer: load delivered file versions into typed raw tables.

A file version is ``(file_path, file_size, modified_at)``.  A load takes the
versions of one feed that the load register does not hold as completed,
checks every data line, and appends the rows of every version without a bad
line into that version's own partition of the bronze table.  The register
gets a "started" row before the write and a "completed" row after it, so a
rerun skips completed versions and a restart after a stop rewrites an
interrupted version's partition instead of adding its rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import feeds as FD
from ..sources import files as FL
from ..sources.schemas import BRONZE_ORDER, Feed
from ..session import stage_path
from ..sources.warehouse import Warehouse

LOADED, FAILED, SKIPPED = "loaded", "failed", "skipped"


class FeedLoadError(RuntimeError):
    """A bronze run stopped at a feed with a bad file version."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def file_versions(feed_files: DataFrame) -> DataFrame:
    """One row per delivered file version with its line count (header included)."""
    per_line = feed_files.select(*FD.VERSION_COLUMNS, "line_no").distinct()
    return per_line.groupBy(*FD.VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("line_count"))


def list_source_files(feed_files: DataFrame) -> DataFrame:
    """The landing area: system, file name, size, modification time, line count."""
    return file_versions(feed_files).select(
        "file_path",
        F.substring_index("file_path", "/", 1).alias("source_system"),
        FD.file_name("file_path").alias("file_name"),
        "file_size", "modified_at", "line_count")


def completed_versions(register: DataFrame) -> DataFrame:
    """File versions whose load completed (a register row with a load time)."""
    return register.where(F.col("loaded_at").isNotNull()).select(*FD.VERSION_COLUMNS).distinct()


def pending_versions(feed_files: DataFrame, register: DataFrame) -> DataFrame:
    """Delivered versions not yet completed, with data lines and why they are due.

    reason: 'interrupted' (a started load never completed), 'changed' (another
    version of the path was registered) or 'new'.
    """
    lines = feed_files.where(F.col("line_no") > 1).select(*FD.VERSION_COLUMNS, "line_no").distinct()
    data = lines.groupBy(*FD.VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("data_lines"))
    versions = file_versions(feed_files).select(*FD.VERSION_COLUMNS)
    versions = versions.join(data, list(FD.VERSION_COLUMNS), "left").fillna(0, ["data_lines"])
    due = versions.join(completed_versions(register), list(FD.VERSION_COLUMNS), "left_anti")
    started = (register.where(F.col("loaded_at").isNull())
               .select(*FD.VERSION_COLUMNS).distinct().withColumn("_started", F.lit(True)))
    known_paths = register.select("file_path").distinct().withColumn("_known", F.lit(True))
    return (due.join(started, list(FD.VERSION_COLUMNS), "left")
               .join(known_paths, "file_path", "left")
               .select(*FD.VERSION_COLUMNS, "data_lines",
                       F.when(F.col("_started"), F.lit("interrupted"))
                        .when(F.col("_known"), F.lit("changed"))
                        .otherwise(F.lit("new")).alias("reason")))


@dataclass
class FeedLoad:
    """Outcome of one feed's bronze load."""
    feed: Feed
    status: str
    rows_appended: int
    versions: DataFrame   # file_path, file_size, modified_at of every version written

    def appended_rows(self, wh: Warehouse) -> DataFrame:
        """The typed rows this load appended (empty when nothing loaded)."""
        ids = self.versions.select(FD.version_id().alias("_version"))
        return wh.bronze_appended(self.feed.table).join(ids, "_version", "left_semi").select(*self.feed.names)


_VERSION_SCHEMA = "file_path string, file_size bigint, modified_at timestamp_ntz"


def stage_checked_lines(wh: Warehouse, feed_files: DataFrame) -> DataFrame:
    """Check every delivered line of the six feeds once and stage the result.

    One scan and one de-duplicating shuffle of the delivered lines serve all
    feeds; the staged lines are partitioned by feed, so each feed's load
    reads only its own folder.  The stage lives under the shared checkpoint
    folder.
    """
    path = stage_path(wh.spark, "feed-lines")
    checked = FD.all_checked_lines(feed_files)
    checked.write.partitionBy("feed").parquet(path)
    return wh.spark.read.schema(checked.schema).parquet(path)


def all_versions(feed_files: DataFrame) -> DataFrame:
    """Every delivered version of the six feeds with its ``feed``, also one that has only a header."""
    return feed_files.select(FD.feed_of_path("file_path").alias("feed"), *FD.VERSION_COLUMNS).where("feed is not null").distinct()


def due_versions(wh: Warehouse, versions: DataFrame, checked: DataFrame) -> DataFrame:
    """Of ``versions`` (with their ``feed``) those not yet completed, with their numbers of data and bad lines.

    ``checked`` holds the checked lines with their ``feed`` (see
    :func:`stage_checked_lines`).  The result is stored, so later register rows
    don't change it.
    """
    status = (versions.join(FD.version_status(checked, ("feed",)), ["feed", *FD.VERSION_COLUMNS], "left")
              .fillna(0, ["data_lines", "bad_lines"]))
    path = stage_path(wh.spark, "due-versions")
    due = status.join(completed_versions(wh.register()), list(FD.VERSION_COLUMNS), "left_anti")
    due.write.parquet(path)
    return wh.spark.read.schema(due.schema).parquet(path)


def load_feed(wh: Warehouse, feed_files: DataFrame, feed: Feed, step: int | None = None,
              due: DataFrame | None = None, checked: DataFrame | None = None, versions: DataFrame | None = None) -> FeedLoad:
    """Append every new good version of ``feed``; record register and audit rows.

    The feed fails when any new version has a bad line; its good versions are
    still appended, each into its own partition.  ``due`` and ``checked`` may
    come from a run over several feeds; ``versions`` lists the delivered versions,
    if some may have no lines at all.
    """
    with wh.lease("bronze"):
        if checked is None:
            checked = FD.checked_lines(feed_files, feed).withColumn("feed", F.lit(feed.table))
        if due is None:
            due = due_versions(wh, all_versions(feed_files.where(FD.path_matches(feed))) if versions is None else versions, checked)
        due = due.where(F.col("feed") == feed.table)
        good = due.where("bad_lines = 0").select(*FD.VERSION_COLUMNS)
        total, failed = due.agg(F.count("*"), F.count_if(F.col("bad_lines") > 0)).first()
        rows = 0
        if total > failed:
            wh.record_versions(good, completed=False)
            mine = checked.where(F.col("feed") == feed.table)
            rows = wh.write_bronze_versions(feed, FD.parse_good_versions(mine, feed, good))
            wh.record_versions(good, completed=True)
        if total:
            wh.audit_versions(due, feed.table, step)
    return FeedLoad(feed, FAILED if failed else LOADED, rows, good)


def load_bronze(wh: Warehouse, feed_files: DataFrame, raise_on_failure: bool = False, versions: DataFrame | None = None) -> DataFrame:
    """Load the six feeds in their fixed order, stopping at the first failed feed.

    Returns one row per feed (step, table_name, status, rows_appended).  With
    ``raise_on_failure`` a failed feed raises :class:`FeedLoadError` after the
    report and audit rows are written.  Of several runs at once, each waits for
    the one before it and then loads what is still due.
    """
    report = []
    failed = None
    with wh.lease("bronze"):
        checked = stage_checked_lines(wh, feed_files)
        due = due_versions(wh, all_versions(feed_files) if versions is None else versions, checked)
        try:
            for step, feed in enumerate(BRONZE_ORDER, start=1):
                if failed is not None:
                    report.append((step, feed.table, SKIPPED, 0))
                    wh.audit("bronze", feed.table, SKIPPED, 0, f"after failed feed {failed}", step)
                    continue
                wh.started("bronze", feed.table, step)
                result = load_feed(wh, feed_files, feed, step, due, checked)
                report.append((step, feed.table, result.status, result.rows_appended))
                wh.audit("bronze", feed.table, result.status, result.rows_appended, None, step)
                if result.status == FAILED:
                    failed = feed.table
        finally:
            wh.flush_audit()
    out = wh.spark.createDataFrame(
        report, "step int, table_name string, status string, rows_appended bigint")
    if failed is not None and raise_on_failure:
        raise FeedLoadError(f"bronze feed {failed} has a bad file version", out)
    return out


def due_files(wh: Warehouse, root: str) -> DataFrame:
    """The files below ``root`` that belong to a feed and whose version isn't loaded, with their ``feed``."""
    files = FL.list_files(wh.spark, root).withColumn("feed", FD.feed_of_path("file_path")).where("feed is not null")
    return files.join(completed_versions(wh.register()), list(FD.VERSION_COLUMNS), "left_anti")


def load_csv_feed(wh: Warehouse, root: str, feed: Feed, step: int | None = None) -> FeedLoad:
    """Append every new good CSV file version of ``feed`` found under ``root``.

    File versions come from file metadata; only the due files are read.  A file with
    a bad line loads nothing and fails the feed.
    """
    with wh.lease("bronze"):
        files = FL.manifest(due_files(wh, root).where(F.col("feed") == feed.table))
        return load_feed(wh, FL.read_lines(files), feed, step, versions=files.select("feed", *FD.VERSION_COLUMNS))


def load_bronze_files(wh: Warehouse, root: str, raise_on_failure: bool = False) -> DataFrame:
    """The daily bronze run over CSV files in a landing folder (same rules as
    :func:`load_bronze`)."""
    with wh.lease("bronze"):
        files = FL.manifest(due_files(wh, root))
        return load_bronze(wh, FL.read_lines(files), raise_on_failure, files.select("feed", *FD.VERSION_COLUMNS))


def newest_versions(feed_files: DataFrame) -> DataFrame:
    """For every path, its version with the greatest ``modified_at``."""
    versions = file_versions(feed_files).select(*FD.VERSION_COLUMNS)
    newest = versions.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    return versions.join(newest, ["file_path", "modified_at"], "left_semi")


def snapshot_rows(checked: DataFrame, newest: DataFrame, feed: Feed) -> DataFrame:
    """Rows of the newest good version of every path of ``feed`` (with ``_version``).

    ``checked`` holds checked lines (all feeds, see :func:`stage_checked_lines`);
    ``newest`` the newest version of every path.
    """
    mine = checked.where(F.col("feed") == F.lit(feed.table))
    status = FD.version_status(mine).join(newest, list(FD.VERSION_COLUMNS), "left_semi")
    good = status.where(F.col("bad_lines") == 0)
    return FD.parse_good_versions(mine, feed, good)


def snapshot_load(wh: Warehouse, feed_files: DataFrame) -> DataFrame:
    """Replace each bronze table with the newest version of each of its files.

    The delivered lines are checked once for all feeds; a feed whose write
    fails keeps its previous table.
    """
    checked = stage_checked_lines(wh, feed_files)
    newest = newest_versions(feed_files)
    report = []
    for step, feed in enumerate(BRONZE_ORDER, start=1):
        try:
            n = wh.replace_bronze(feed, snapshot_rows(checked, newest, feed))
            report.append((step, feed.table, LOADED, n))
            wh.audit("bronze", feed.table, LOADED, n, "snapshot", step)
        except Exception as exc:  # the previous table stays readable
            report.append((step, feed.table, FAILED, 0))
            wh.audit("bronze", feed.table, FAILED, 0, str(exc), step)
    wh.flush_audit()
    return wh.spark.createDataFrame(
        report, "step int, table_name string, status string, rows_appended bigint")


def snapshot_load_files(wh: Warehouse, root: str) -> DataFrame:
    """Replace each bronze table with the CSV files now in the landing folder.

    A folder holds one version of every path, so it is the latest snapshot; a
    file with a bad line contributes no rows, and a feed whose write fails
    keeps its previous table.
    """
    return snapshot_load(wh, FL.read_lines(FL.manifest(FL.list_files(wh.spark, root))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over feed_files and loaded_files.
# ---------------------------------------------------------------------------

def _field_sql(i: int) -> str:
    return f"nullif(nullif(f[{i + 1}], ''), '\\N')"


def _bad_line_sql(feed: Feed) -> str:
    """A DuckDB predicate that is true for a line that does not fit ``feed``."""
    terms = [f"len(f) <> {len(feed.columns)}"]
    for i, col in enumerate(feed.columns):
        v = _field_sql(i)
        if col.type == "bigint":
            terms.append(f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, '-?[0-9]+') "
                         f"OR TRY_CAST({v} AS BIGINT) IS NULL))")
        elif col.type == "date":
            terms.append(f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}') "
                         f"OR try_strptime({v}, '%Y-%m-%d') IS NULL))")
        elif col.width is not None:
            terms.append(f"coalesce(length({v}) > {col.width}, false)")
    return " OR ".join(terms)


def _typed_sql(feed: Feed) -> str:
    cols = []
    for i, col in enumerate(feed.columns):
        v = _field_sql(i)
        if col.type == "bigint":
            cols.append(f"TRY_CAST({v} AS BIGINT) AS {col.name}")
        elif col.type == "date":
            cols.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS {col.name}")
        else:
            cols.append(f"{v} AS {col.name}")
    return ", ".join(cols)


def _path_sql(feed: Feed) -> str:
    cond = f"ends_with(file_path, '/{feed.file_name}')"
    if feed.table == "erp_cat_g1v2":
        cond = f"({cond} OR file_path = '{feed.file_name}')"
    return cond


def _checked_cte_sql(feed: Feed, lines: str = "feed_files") -> str:
    return f"""
lines AS (SELECT DISTINCT file_path, file_size, modified_at, line_no, line FROM {lines}
          WHERE {_path_sql(feed)} AND line_no > 1),
parsed AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM lines),
checked AS (SELECT *, ({_bad_line_sql(feed)}) AS bad FROM parsed),
done AS (SELECT DISTINCT file_path, file_size, modified_at FROM loaded_files WHERE loaded_at IS NOT NULL),
due AS (SELECT file_path, file_size, modified_at, count(*) AS data_lines, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS bad_lines
        FROM checked c
        WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.file_path = c.file_path AND d.file_size = c.file_size
                                                  AND d.modified_at = c.modified_at)
        GROUP BY ALL)"""


def bronze_load_sql(feed: Feed, lines: str = "feed_files") -> str:
    """The rows a bronze load of ``feed`` appends from a table of delivered lines."""
    return (f"WITH {_checked_cte_sql(feed, lines)}\n"
            f"SELECT {_typed_sql(feed)} FROM checked JOIN due USING (file_path, file_size, modified_at) "
            f"WHERE due.bad_lines = 0")


BRONZE_LOAD_CUSTOMERS_SQL = bronze_load_sql(BRONZE_ORDER[0])
BRONZE_LOAD_PRODUCTS_SQL = bronze_load_sql(BRONZE_ORDER[1])
BRONZE_LOAD_SALES_SQL = bronze_load_sql(BRONZE_ORDER[2])
BRONZE_LOAD_CATEGORIES_SQL = bronze_load_sql(BRONZE_ORDER[3])
BRONZE_LOAD_DEMOGRAPHICS_SQL = bronze_load_sql(BRONZE_ORDER[4])
BRONZE_LOAD_LOCATIONS_SQL = bronze_load_sql(BRONZE_ORDER[5])


def _feed_status_sql(step: int, feed: Feed) -> str:
    return (f"SELECT {step} AS step, '{feed.table}' AS table_name, "
            f"(SELECT count(*) FILTER (WHERE bad_lines > 0) FROM (WITH {_checked_cte_sql(feed)} SELECT * FROM due)) "
            f"AS bad_versions, "
            f"(SELECT coalesce(sum(data_lines) FILTER (WHERE bad_lines = 0), 0) "
            f"FROM (WITH {_checked_cte_sql(feed)} SELECT * FROM due)) AS good_rows")


LOAD_BRONZE_SQL = (
    "WITH per_feed AS (" + " UNION ALL ".join(_feed_status_sql(i + 1, f) for i, f in enumerate(BRONZE_ORDER))
    + """),
marked AS (SELECT *, coalesce(sum(CASE WHEN bad_versions > 0 THEN 1 ELSE 0 END)
                              OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before
           FROM per_feed)
SELECT CAST(step AS INTEGER) AS step, table_name,
       CASE WHEN failed_before > 0 THEN 'skipped' WHEN bad_versions > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CAST(CASE WHEN failed_before > 0 THEN 0 ELSE good_rows END AS BIGINT) AS rows_appended
FROM marked""")

LIST_SOURCE_FILES_SQL = """
SELECT file_path, split_part(file_path, '/', 1) AS source_system,
       string_split(file_path, '/')[-1] AS file_name, file_size, modified_at,
       count(DISTINCT line_no) AS line_count
FROM feed_files GROUP BY file_path, file_size, modified_at
"""

INCREMENTAL_FILE_LOAD_SQL = """
WITH versions AS (SELECT file_path, file_size, modified_at,
                         count(DISTINCT line_no) FILTER (WHERE line_no > 1) AS data_lines
                  FROM feed_files GROUP BY ALL),
done AS (SELECT DISTINCT file_path, file_size, modified_at FROM loaded_files WHERE loaded_at IS NOT NULL)
SELECT v.file_path, v.file_size, v.modified_at, v.data_lines,
       CASE WHEN EXISTS (SELECT 1 FROM loaded_files r WHERE r.file_path = v.file_path AND r.file_size = v.file_size
                         AND r.modified_at = v.modified_at AND r.loaded_at IS NULL) THEN 'interrupted'
            WHEN EXISTS (SELECT 1 FROM loaded_files r WHERE r.file_path = v.file_path) THEN 'changed'
            ELSE 'new' END AS reason
FROM versions v
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.file_path = v.file_path AND d.file_size = v.file_size
                                          AND d.modified_at = v.modified_at)
"""


def _quarantine_sql(feed: Feed) -> str:
    reasons = []
    n = len(feed.columns)
    ints = [f"({_field_sql(i)} IS NOT NULL AND (NOT regexp_full_match({_field_sql(i)}, '-?[0-9]+') "
            f"OR TRY_CAST({_field_sql(i)} AS BIGINT) IS NULL))"
            for i, c in enumerate(feed.columns) if c.type == "bigint"]
    dates = [f"({_field_sql(i)} IS NOT NULL AND (NOT regexp_full_match({_field_sql(i)}, "
             f"'[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}') OR try_strptime({_field_sql(i)}, '%Y-%m-%d') IS NULL))"
             for i, c in enumerate(feed.columns) if c.type == "date"]
    longs = [f"coalesce(length({_field_sql(i)}) > {c.width}, false)"
             for i, c in enumerate(feed.columns) if c.type == "string" and c.width is not None]
    reasons.append(f"WHEN len(f) <> {n} THEN 'field_count'")
    if ints:
        reasons.append(f"WHEN {' OR '.join(ints)} THEN 'not_integer'")
    if dates:
        reasons.append(f"WHEN {' OR '.join(dates)} THEN 'bad_date'")
    if longs:
        reasons.append(f"WHEN {' OR '.join(longs)} THEN 'too_long'")
    return (f"SELECT file_path, modified_at, line_no, line, CASE {' '.join(reasons)} END AS reason "
            f"FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM "
            f"(SELECT DISTINCT file_path, modified_at, line_no, line FROM feed_files "
            f"WHERE string_split(file_path, '/')[-1] = '{feed.file_name}' AND line_no > 1))")


FEED_LINE_VALIDATION_SQL = ("SELECT * FROM (" + " UNION ALL ".join(_quarantine_sql(f) for f in BRONZE_ORDER)
                            + ") WHERE reason IS NOT NULL")

BRONZE_SNAPSHOT_LOAD_SQL = """
WITH newest AS (SELECT file_path, max(modified_at) AS modified_at FROM feed_files
                WHERE ends_with(file_path, '/cust_info.csv') GROUP BY file_path),
lines AS (SELECT DISTINCT l.file_path, l.modified_at, l.line_no, l.line FROM feed_files l
          JOIN newest USING (file_path, modified_at) WHERE l.line_no > 1),
parsed AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM lines),
checked AS (SELECT *, (""" + _bad_line_sql(BRONZE_ORDER[0]) + """) AS bad FROM parsed),
good AS (SELECT file_path, modified_at FROM checked GROUP BY ALL HAVING NOT bool_or(bad))
SELECT """ + _typed_sql(BRONZE_ORDER[0]) + """ FROM checked JOIN good USING (file_path, modified_at)
"""
