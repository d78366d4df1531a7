"""The raw snapshot folder: file listing, CSV lines and quote fields.

A snapshot is one CSV file written by a collection run. The folder is held
as a table with one row per file (``file_id``, ``path``, ``modified_at``,
``content``), so reading "every file" is a scan, and "per file" is a key
rather than a loop.

Each file's content is split into lines inside the task that read it
(``posexplode`` of ``split``), and every line is matched to its own file's
header by name, so files with reordered or extra columns read correctly
where a positional multi-file CSV read would silently mix them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curveworks.functions.dates import with_standardized_date
from curveworks.functions.text import (
    MISSING_TOKENS,
    blank_to_null,
    csv_raw_fields,
    csv_unquote,
    normalize_name,
    split_csv_line,
    strip_cr,
)
from curveworks.spec import QUOTE_FIELDS, UNUSED_COLUMNS

SNAPSHOT_FOLDER = "outputs_csv"


def snapshot_manifest(files: DataFrame, folder: str = SNAPSHOT_FOLDER) -> DataFrame:
    """One row per snapshot file of the folder, with its identity.

    A file counts when its path is ``{folder}/{file name}`` with no further
    '/', and its name without the extension splits at ' ~ ' into exactly a
    yyyy-MM-dd date, a collector name and 'v' plus digits. Files in
    sub-folders and other names are skipped.

    Only the listing columns are read; the CSV text is never touched.
    """
    prefix = folder.rstrip("/") + "/"
    f = files.select("file_id", "path", "modified_at")
    file_name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    has_dot = F.instr(file_name, ".") > 0
    stem = F.when(has_dot, F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)).otherwise(file_name)
    extension = F.when(has_dot, F.substring_index(file_name, ".", -1)).otherwise(F.lit(""))
    parts = F.split(stem, " ~ ", -1)
    date_text = F.get(parts, 0)
    version_text = F.get(parts, 2)
    snapshot_date = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    version = F.when(version_text.rlike(r"^v\d+$"), F.substring(version_text, 2, 1 << 30).try_cast("int"))
    out = f.select(
        "file_id", "path",
        snapshot_date.alias("snapshot_date"),
        F.get(parts, 1).alias("name"),
        version.alias("version"),
        extension.alias("extension"),
        "modified_at",
        F.size(parts).alias("_n"),
        F.col("path").startswith(prefix).alias("_in_folder"),
        F.instr(file_name, "/").alias("_slash"),
    )
    return (
        out.where(
            F.col("_in_folder") & (F.col("_slash") == 0) & (F.col("_n") == 3)
            & F.col("snapshot_date").isNotNull() & F.col("version").isNotNull()
        )
        .drop("_n", "_in_folder", "_slash")
    )


def _lines(files: DataFrame) -> DataFrame:
    """Every physical line of every file, with the file's parsed header.

    The header is parsed once per file, before the lines are exploded, so
    it costs one parse per file rather than one per line.
    """
    lines = F.split(F.col("content"), "\n", -1)
    return (
        files.select(
            "file_id",
            split_csv_line(strip_cr(F.get(lines, 0))).alias("header"),
            F.posexplode(lines).alias("_pos", "_line"),
        )
        .select(
            "file_id",
            (F.col("_pos") + 1).cast("int").alias("line_no"),
            "header",
            strip_cr(F.col("_line")).alias("line"),
        )
    )


def raw_snapshot_scan(files: DataFrame, header_lines: int = 2) -> DataFrame:
    """All-text rows of every snapshot file, each with its own header.

    Line 1 is the header and the other header lines (``header_lines``, two
    by default, the second one repeating the page's lower header level) are
    skipped, as are blank lines. Fields follow double-quote CSV quoting.
    A line with more or fewer fields than the header is kept as it is.
    """
    return (
        _lines(files.select("file_id", "content"))
        .where((F.col("line_no") > header_lines) & (F.col("line") != ""))
        .select("file_id", "line_no", "header", split_csv_line(F.col("line")).alias("cells"))
    )


def has_data_lines(header_lines: int = 2) -> Column:
    """Whether a file's text holds a non-blank line after its header lines;
    evaluated per file on the split text, without exploding it."""
    lines = F.split(F.col("content"), "\n", -1)
    after = F.slice(lines, header_lines + 1, F.greatest(F.size(lines), F.lit(1)))
    return F.exists(after, lambda line: strip_cr(line) != "")


def gives_quotes(header_lines: int = 2) -> Column:
    """Whether a file has all quote fields and a data line, so that
    :func:`clean_quotes` gives rows for it; evaluated per file."""
    norm = normalized_header(split_csv_line(strip_cr(F.get(F.split(F.col("content"), "\n", -1), 0))))
    return F.size(F.array_intersect(norm, F.array(*[F.lit(c) for c in QUOTE_FIELDS]))).eqNullSafe(
        len(QUOTE_FIELDS)) & has_data_lines(header_lines)


def normalized_header(header: Column) -> Column:
    return F.transform(header, normalize_name)


def normalize_columns(files: DataFrame) -> DataFrame:
    """Every header name of every file, raw and normalized, by position."""
    lines = F.split(F.col("content"), "\n", -1)
    header = split_csv_line(strip_cr(F.get(lines, 0)))
    return (
        files.select("file_id", F.posexplode(header).alias("column_pos", "raw_name"))
        .select("file_id", F.col("column_pos").cast("int"), "raw_name",
                normalize_name(F.col("raw_name")).alias("name"))
    )


def prune_columns(files: DataFrame, unused=UNUSED_COLUMNS, required=QUOTE_FIELDS) -> DataFrame:
    """Per file: the header names the curve job keeps, the quote fields it
    lacks, and whether the file is usable."""
    lines = F.split(F.col("content"), "\n", -1)
    norm = normalized_header(split_csv_line(strip_cr(F.get(lines, 0))))
    drop = F.array(*[F.lit(c) for c in unused])
    kept = F.filter(norm, lambda n: ~F.array_contains(drop, n) & ~F.lower(n).contains("unnamed"))
    out = files.select("file_id", kept.alias("kept"))
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda r: ~F.array_contains(F.col("kept"), r))
    return out.select("file_id", "kept", missing.alias("missing")).withColumn("valid", F.size("missing") == 0)


def _field(header_norm: Column, cells: Column, name: str) -> Column:
    idx = F.array_position(header_norm, F.lit(name))
    return F.when(idx > 0, F.get(cells, (idx - 1).cast("int")))


def _file_fields(files: DataFrame, fields, header_lines: int, optional=()) -> DataFrame:
    """Every data line of the files holding all of ``fields`` (normalized
    header names), with the cells of those and of the ``optional`` ones (null
    where a file lacks them). The header is parsed and each
    field's position found once per file, and files lacking a field are
    dropped, before any line is exploded."""
    lines = F.split(F.col("content"), "\n", -1)
    norm = normalized_header(split_csv_line(strip_cr(F.get(lines, 0))))
    needed = [F.col(f"_i_{c}") for c in fields]
    fields = (*fields, *optional)
    idx = [f"_i_{c}" for c in fields]
    per_file = files.select(
        "file_id", *[F.array_position(norm, F.lit(c)).cast("int").alias(i) for c, i in zip(fields, idx)],
        lines.alias("_lines"),
    ).where(F.least(*needed) > 0 if len(needed) > 1 else needed[0] > 0)
    exploded = per_file.select("file_id", *idx, F.posexplode("_lines").alias("_pos", "_line")).where(
        (F.col("_pos") >= header_lines) & (strip_cr(F.col("_line")) != ""))
    parsed = exploded.select("file_id", (F.col("_pos") + 1).cast("int").alias("line_no"), *idx,
                             csv_raw_fields(strip_cr(F.col("_line"))).alias("_cells"))
    return parsed.select("file_id", "line_no",
                         *[csv_unquote(F.get(F.col("_cells"), F.col(i) - 1)).alias(c) for c, i in zip(fields, idx)])


def clean_quotes(files: DataFrame, header_lines: int = 2, tokens=MISSING_TOKENS,
                 keep_raw_date: bool = False, optional=()) -> DataFrame:
    """The five quote fields of every data line, found by header name, and the
    ``optional`` ones where the file has them.

    A file lacking any quote field gives no rows. Empty cells and the
    missing-value tokens are null; the collected date is standardized.
    Repeated lines stay repeated.
    """
    cells = _file_fields(files, QUOTE_FIELDS, header_lines, optional)
    out = cells.select("file_id", "line_no", *[blank_to_null(F.col(c), tokens).alias(c) for c in (*QUOTE_FIELDS, *optional)])
    if keep_raw_date:
        out = out.withColumn("collected_date_raw", F.col("collected_date"))
    return with_standardized_date(out, "collected_date", "collected_date")


def collected_dates(files: DataFrame, header_lines: int = 2) -> DataFrame:
    """Raw and standardized collected date of every line of files that have
    a collected-date column."""
    cells = _file_fields(files, ("collected_date",), header_lines)
    return with_standardized_date(cells.select("file_id", "line_no", F.col("collected_date").alias("raw")),
                                  "raw", "standardized")


# Reference SQL (DuckDB) for the snapshot folder listing, over a view named
# snapshot_files; used to test snapshot_manifest.
SNAPSHOT_MANIFEST_SQL = r"""
WITH f AS (
  SELECT file_id, path, modified_at, substr(path, 13) AS fname
  FROM snapshot_files
  WHERE starts_with(path, 'outputs_csv/') AND position('/' IN substr(path, 13)) = 0
), s AS (
  SELECT *,
         CASE WHEN position('.' IN fname) > 0 THEN regexp_extract(fname, '^(.*)\.[^.]*$', 1) ELSE fname END AS stem,
         CASE WHEN position('.' IN fname) > 0 THEN regexp_extract(fname, '\.([^.]*)$', 1) ELSE '' END AS extension
  FROM f
), p AS (SELECT *, string_split(stem, ' ~ ') AS parts FROM s)
SELECT file_id, path, CAST(try_strptime(parts[1], '%Y-%m-%d') AS DATE) AS snapshot_date, parts[2] AS name,
       TRY_CAST(substr(parts[3], 2) AS INTEGER) AS version, extension, modified_at
FROM p
WHERE len(parts) = 3 AND regexp_matches(parts[1], '^\d{4}-\d{2}-\d{2}$') AND regexp_matches(parts[3], '^v\d+$')
  AND try_strptime(parts[1], '%Y-%m-%d') IS NOT NULL AND TRY_CAST(substr(parts[3], 2) AS INTEGER) IS NOT NULL
"""


# Reference SQL (DuckDB) for clean_quotes over the snapshot_files view:
# lines split at LF with a trailing CR removed, fields split with
# double-quote quoting, columns found by normalized header name.
_CLEAN_QUOTES_TEMPLATE = r"""
WITH f AS (
  SELECT file_id, string_split(content, chr(10)) AS lines FROM snapshot_files
), h AS (
  SELECT file_id, lines,
         list_transform(
           list_transform(
             regexp_extract_all(regexp_replace(lines[1], '\r$', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
             lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                       THEN replace(x[2:-2], '""', '"') ELSE x END),
           lambda x: replace(replace(lower(x), ' ', '_'), '_/_', '_')) AS norm
  FROM f
), i AS (
  SELECT file_id, lines,
         coalesce(list_position(norm, 'metric_id'), 0) AS i_m, coalesce(list_position(norm, 'month'), 0) AS i_mo,
         coalesce(list_position(norm, 'prior_settle'), 0) AS i_p, coalesce(list_position(norm, 'updated'), 0) AS i_u,
         coalesce(list_position(norm, 'collected_date'), 0) AS i_c
  FROM h
), l AS (
  SELECT file_id, i_m, i_mo, i_p, i_u, i_c, n AS line_no, regexp_replace(lines[n], '\r$', '') AS line
  FROM (SELECT *, generate_subscripts(lines, 1) AS n FROM i)
  WHERE n >= 3 AND least(i_m, i_mo, i_p, i_u, i_c) > 0
), c AS (
  SELECT file_id, line_no, i_m, i_mo, i_p, i_u, i_c,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells
  FROM l WHERE line <> ''
), v AS (
  SELECT file_id, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN cells[i_m] = '' OR cells[i_m] IN ('N/A', 'NA', 'NaN', 'null') THEN NULL ELSE cells[i_m] END AS metric_id,
         CASE WHEN cells[i_mo] = '' OR cells[i_mo] IN ('N/A', 'NA', 'NaN', 'null') THEN NULL ELSE cells[i_mo] END AS month,
         CASE WHEN cells[i_p] = '' OR cells[i_p] IN ('N/A', 'NA', 'NaN', 'null') THEN NULL ELSE cells[i_p] END AS prior_settle,
         CASE WHEN cells[i_u] = '' OR cells[i_u] IN ('N/A', 'NA', 'NaN', 'null') THEN NULL ELSE cells[i_u] END AS updated,
         CASE WHEN cells[i_c] = '' OR cells[i_c] IN ('N/A', 'NA', 'NaN', 'null') THEN NULL ELSE cells[i_c] END AS raw_date
  FROM c
), d AS (
  SELECT *, CASE WHEN contains(raw_date, '/') THEN string_split(raw_date, '/') ELSE string_split(raw_date, '-') END AS dp
  FROM v
), s AS (
  SELECT *,
         CASE WHEN contains(raw_date, '/') THEN dp[3] ELSE dp[1] END AS y,
         CASE WHEN contains(raw_date, '/') THEN dp[1] ELSE dp[2] END AS m,
         CASE WHEN contains(raw_date, '/') THEN dp[2] ELSE dp[3] END AS dd
  FROM d
)
SELECT file_id, line_no, metric_id, month, prior_settle, updated,/*EXTRA*/
       CASE WHEN raw_date IS NULL OR raw_date = '' OR len(dp) <> 3 THEN NULL
            ELSE (CASE WHEN length(y) >= 4 THEN y ELSE lpad(y, 4, '0') END) || '-'
                 || (CASE WHEN length(m) >= 2 THEN m ELSE lpad(m, 2, '0') END) || '-'
                 || (CASE WHEN length(dd) >= 2 THEN dd ELSE lpad(dd, 2, '0') END) END AS collected_date
FROM s
"""


def clean_quotes_sql(with_raw_date: bool = False) -> str:
    """Reference SQL of clean_quotes, optionally with the date as read
    (``raw_date``) before the collected date."""
    return _CLEAN_QUOTES_TEMPLATE.replace("/*EXTRA*/", " raw_date," if with_raw_date else "")


CLEAN_QUOTES_SQL = clean_quotes_sql()

_SQL_FIELDS = r"""list_transform(regexp_extract_all({x}, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
  lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""
_SQL_NORM_ONE = "replace(replace(lower({x}), ' ', '_'), '_/_', '_')"
_SQL_NORM = "list_transform({x}, lambda n: " + _SQL_NORM_ONE.replace("{x}", "n") + ")"
_SQL_HEADERS = r"""
WITH f AS (SELECT file_id, string_split(content, chr(10)) AS lines FROM snapshot_files),
h AS (SELECT file_id, lines, """ + _SQL_FIELDS.replace("{x}", r"regexp_replace(lines[1], '\r$', '')") + r""" AS header
      FROM f),
l AS (SELECT file_id, header, n, regexp_replace(lines[n], '\r$', '') AS line
      FROM (SELECT *, generate_subscripts(lines, 1) AS n FROM h))
"""


def _sql_standardized(raw: str) -> str:
    parts = f"(CASE WHEN contains({raw}, '/') THEN string_split({raw}, '/') ELSE string_split({raw}, '-') END)"

    def pad(expr, n):
        return f"(CASE WHEN length({expr}) >= {n} THEN {expr} ELSE lpad({expr}, {n}, '0') END)"

    slash = f"contains({raw}, '/')"
    y = f"(CASE WHEN {slash} THEN {parts}[3] ELSE {parts}[1] END)"
    m = f"(CASE WHEN {slash} THEN {parts}[1] ELSE {parts}[2] END)"
    d = f"(CASE WHEN {slash} THEN {parts}[2] ELSE {parts}[3] END)"
    return (f"(CASE WHEN {raw} IS NULL OR {raw} = '' OR len({parts}) <> 3 THEN NULL "
            f"ELSE {pad(y, 4)} || '-' || {pad(m, 2)} || '-' || {pad(d, 2)} END)")


# Reference SQL (DuckDB) for the other snapshot readers, over the
# snapshot_files view.
RAW_SNAPSHOT_SCAN_SQL = _SQL_HEADERS + (
    "SELECT file_id, CAST(n AS INTEGER) AS line_no, header, " + _SQL_FIELDS.replace("{x}", "line")
    + " AS cells FROM l WHERE n >= 3 AND line <> ''")

NORMALIZE_COLUMNS_SQL = _SQL_HEADERS + (
    "SELECT file_id, CAST(i - 1 AS INTEGER) AS column_pos, header[i] AS raw_name, "
    + _SQL_NORM_ONE.replace("{x}", "header[i]") + " AS name "
    "FROM (SELECT file_id, header, generate_subscripts(header, 1) AS i FROM h)")

PRUNE_COLUMNS_SQL = _SQL_HEADERS + (
    ", k AS (SELECT file_id, list_filter(" + _SQL_NORM.replace("{x}", "header")
    + ", lambda n: NOT list_contains(" + str(list(UNUSED_COLUMNS)) + ", n) AND NOT contains(lower(n), 'unnamed'))"
    " AS kept FROM h) "
    "SELECT file_id, kept, list_filter(" + str(list(QUOTE_FIELDS)) + ", lambda r: NOT list_contains(kept, r)) AS missing, "
    "len(list_filter(" + str(list(QUOTE_FIELDS)) + ", lambda r: NOT list_contains(kept, r))) = 0 AS valid FROM k")

COLLECTED_DATES_SQL = _SQL_HEADERS + (
    ", i AS (SELECT file_id, n, line, coalesce(list_position(" + _SQL_NORM.replace("{x}", "header")
    + ", 'collected_date'), 0) AS ic FROM l WHERE n >= 3 AND line <> ''), "
    "r AS (SELECT file_id, CAST(n AS INTEGER) AS line_no, (" + _SQL_FIELDS.replace("{x}", "line")
    + ")[ic] AS raw FROM i WHERE ic > 0) "
    "SELECT file_id, line_no, raw, " + _sql_standardized("raw") + " AS standardized FROM r")
