"""Gate, flag and trim stored reports, and stack them into one history.

Every step is keyed by report: the schema gate is a per-row comparison with
the template's fingerprint (no join), and the tail trim is one window per
report, whose size a report bounds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.prices import to_price
from curveworks.functions.text import cell_by_name, md5_of_names, snake_name
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def fingerprint_of(names) -> str:
    """MD5 hex of the names joined by '~' (a None name is empty text)."""
    return hashlib.md5("~".join("" if n is None else n for n in names).encode("utf-8")).hexdigest()


def schema_fingerprints(headers: DataFrame, templates: DataFrame) -> DataFrame:
    """Fingerprint of every report header and every template column list."""
    reports = headers.select(F.lit("report").alias("kind"), F.col("report_id").alias("id"),
                             md5_of_names(F.col("header")).alias("fingerprint"))
    temps = templates.select(F.lit("template").alias("kind"), F.col("name").alias("id"),
                             md5_of_names(F.col("columns")).alias("fingerprint"))
    return reports.unionByName(temps)


def schema_gate(scan: DataFrame, template) -> DataFrame:
    """Rows of reports whose header fingerprint equals the template's. Order
    and case of names count; types do not."""
    return scan.where(md5_of_names(F.col("header")) == F.lit(fingerprint_of(template)))


def schema_rejects(headers: DataFrame, template) -> DataFrame:
    """Reports whose header fails the gate, with header and fingerprint."""
    fp = md5_of_names(F.col("header"))
    return headers.select("report_id", "header", fp.alias("fingerprint")).where(
        F.col("fingerprint") != F.lit(fingerprint_of(template)))


def flag_incomplete(scan: DataFrame, checked=DEFAULT_SPEC.checked_prices) -> DataFrame:
    """``incomplete`` = 1 when any checked price cell is null, empty, NaN or
    not a decimal number. Reports whose header lacks a checked column give
    no rows."""
    return with_incomplete(scan, checked).select("report_id", "pos", "incomplete")


def with_incomplete(scan: DataFrame, checked=DEFAULT_SPEC.checked_prices) -> DataFrame:
    """Scan rows of reports that have every checked column, plus their
    ``incomplete`` flag."""
    has_all = F.forall(F.array(*[F.lit(c) for c in checked]), lambda c: F.array_contains(F.col("header"), c))
    bad = F.array(*[to_price(cell_by_name(F.col("header"), F.col("cells"), c)).isNull() for c in checked])
    return scan.where(has_all).withColumn("incomplete", F.exists(bad, lambda b: b).cast("int"))


def trim_incomplete_tail(flags: DataFrame, exact: bool = False, key: str = "report_id") -> DataFrame:
    """Cut each report's trailing run of incomplete rows.

    With ``L`` the last complete position and ``last`` the last position:
    by default all rows stay when ``L == last``; otherwise rows before ``L``
    stay, so row ``L`` goes too, and with no complete row every row but the
    last stays (the published history's rule). ``exact`` keeps rows up to
    and including ``L``, and nothing without a complete row.
    """
    w = Window.partitionBy(key)
    staged = (flags.withColumn("_L", F.max(F.when(F.col("incomplete") == 0, F.col("pos"))).over(w))
              .withColumn("_last", F.max("pos").over(w)))
    if exact:
        keep = F.col("_L").isNotNull() & (F.col("pos") <= F.col("_L"))
    else:
        keep = (F.when(F.col("_L") == F.col("_last"), F.lit(True))
                .when(F.col("_L").isNotNull(), F.col("pos") < F.col("_L"))
                .otherwise(F.col("pos") < F.col("_last")))
    return staged.where(keep).drop("_L", "_last")


def history_columns(template, spec: CurveSpec = DEFAULT_SPEC):
    """Typed output columns of stored report cells laid out as ``template``:
    the month rank as int, prices as double, other cells as text."""
    prices = set(spec.price_headers().values()) | set(spec.per_gallon)
    cols = []
    for i, h in enumerate(template):
        cell = F.get(F.col("cells"), i)
        if h == "Month Rank":
            cell = cell.try_cast("int")
        elif h in prices:
            cell = to_price(cell)
        cols.append(cell.alias(snake_name(h)))
    return cols


def combined_history(scan: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC, exact: bool = False) -> DataFrame:
    """Gate stored reports on the template, trim each curve's incomplete
    tail and stack the kept rows, typed, under the template's columns.

    The gate runs first, so a report lacking a checked column is rejected
    rather than failing the run. No passing report gives an empty table.
    """
    flagged = with_incomplete(schema_gate(scan, template), spec.checked_prices)
    kept = trim_incomplete_tail(flagged, exact=exact)
    return kept.select("report_id", "pos", *history_columns(template, spec))


def union_history(scan: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC, exact: bool = False) -> DataFrame:
    """The gated, trimmed reports stacked as stored: ``report_id``, ``pos``,
    ``header`` and the raw ``cells`` (the history before typing)."""
    flagged = with_incomplete(schema_gate(scan, template), spec.checked_prices)
    return trim_incomplete_tail(flagged, exact=exact).select("report_id", "pos", "header", "cells")


def trimmed_flags(scan: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC, exact: bool = False) -> DataFrame:
    """Kept (report, position) pairs of gated reports, with their flag."""
    return trim_incomplete_tail(flag_incomplete(schema_gate(scan, template), spec.checked_prices), exact=exact)


def date_span(history: DataFrame) -> DataFrame:
    """First and last collected date of the history, as text; one row, two
    nulls when the history is empty."""
    return history.agg(F.min("collected_date").alias("first_date"), F.max("collected_date").alias("last_date"))


def _combined_history_sql() -> str:
    from curveworks.spec import DEFAULT_TEMPLATE

    number = "'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'"

    def price(cell):
        return (f"CASE WHEN regexp_full_match({cell}, {number}) "
                f"THEN TRY_CAST(trim({cell}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END")

    prices = set(DEFAULT_SPEC.price_headers().values()) | set(DEFAULT_SPEC.per_gallon)
    cols = []
    for i, h in enumerate(DEFAULT_TEMPLATE, start=1):
        cell = f"cells[{i}]"
        expr = f"TRY_CAST({cell} AS INTEGER)" if h == "Month Rank" else price(cell) if h in prices else cell
        cols.append(f"{expr} AS {snake_name(h)}")
    checked = " OR ".join(f"{price(f'cells[list_position(header, {chr(39)}{c}{chr(39)})]')} IS NULL"
                          for c in DEFAULT_SPEC.checked_prices)
    fp = "md5(array_to_string(list_transform({x}, lambda n: coalesce(n, '')), '~'))"
    return f"""
WITH r AS (SELECT DISTINCT report_file, sheet, row_pos, cells FROM report_rows),
dv AS (SELECT * FROM r WHERE sheet = 'Data_Vertical' AND ends_with(report_file, '.xlsx')
                        AND NOT contains(lower(report_file), 'combined')),
hdr AS (SELECT report_file, cells AS header FROM dv WHERE row_pos = 0),
scan AS (SELECT split_part(d.report_file, '.', 1) AS report_id, d.row_pos - 1 AS pos, h.header, d.cells
         FROM dv d JOIN hdr h ON d.report_file = h.report_file WHERE d.row_pos >= 1),
tpl AS (SELECT {fp.format(x='columns')} AS fp FROM report_templates WHERE name = 'default'),
gated AS (SELECT s.*, CASE WHEN {checked} THEN 1 ELSE 0 END AS incomplete
          FROM scan s WHERE {fp.format(x='s.header')} = (SELECT fp FROM tpl)),
w AS (SELECT *, max(pos) FILTER (WHERE incomplete = 0) OVER (PARTITION BY report_id) AS l,
             max(pos) OVER (PARTITION BY report_id) AS last FROM gated),
kept AS (SELECT * FROM w WHERE CASE WHEN l = last THEN true WHEN l IS NOT NULL THEN pos < l ELSE pos < last END)
SELECT report_id, CAST(pos AS INTEGER) AS pos, {", ".join(cols)} FROM kept
"""


# Reference SQL (DuckDB) for combined_history with the default template,
# over the report_rows and report_templates views.
COMBINED_HISTORY_SQL = _combined_history_sql()


_SQL_FP = "md5(array_to_string(list_transform({x}, lambda n: coalesce(n, '')), '~'))"
_SQL_NUMBER = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def _report_sql(body: str) -> str:
    """``body`` over CTEs of the stored reports: ``scan`` (data rows with
    header), ``hdr`` (each report's header) and ``tpl`` (the default
    template's fingerprint)."""
    from curveworks.sources.reports import DAILY_REPORT_SCAN_SQL

    return f"""
WITH scan AS ({DAILY_REPORT_SCAN_SQL}),
r AS (SELECT DISTINCT report_file, sheet, row_pos, cells FROM report_rows),
hdr AS (SELECT split_part(report_file, '.', 1) AS report_id, cells AS header FROM r
        WHERE sheet = 'Data_Vertical' AND row_pos = 0 AND ends_with(report_file, '.xlsx')
          AND NOT contains(lower(report_file), 'combined')),
tpl AS (SELECT {_SQL_FP.format(x='columns')} AS fp FROM report_templates WHERE name = 'default')
{body}"""


def _flags_body(gated: bool) -> str:
    bad = " OR ".join(f"NOT coalesce(regexp_full_match(cells[list_position(header, '{c}')], {_SQL_NUMBER}), false)"
                      for c in DEFAULT_SPEC.checked_prices)
    where = " AND ".join(f"list_contains(header, '{c}')" for c in DEFAULT_SPEC.checked_prices)
    if gated:
        where += f" AND {_SQL_FP.format(x='header')} = (SELECT fp FROM tpl)"
    return f"SELECT report_id, pos, CASE WHEN {bad} THEN 1 ELSE 0 END AS incomplete FROM scan WHERE {where}"


def _trim_sql(exact: bool) -> str:
    keep = ("l IS NOT NULL AND pos <= l" if exact
            else "CASE WHEN l = last THEN true WHEN l IS NOT NULL THEN pos < l ELSE pos < last END")
    return _report_sql(f""", f AS ({_flags_body(True)}),
w AS (SELECT *, max(pos) FILTER (WHERE incomplete = 0) OVER (PARTITION BY report_id) AS l,
             max(pos) OVER (PARTITION BY report_id) AS last FROM f)
SELECT report_id, pos, incomplete FROM w WHERE {keep}""")


# Reference SQL (DuckDB) for the report-side jobs, over the report_rows and
# report_templates views; used to test the functions above.
SCHEMA_FINGERPRINT_SQL = _report_sql(
    f"SELECT 'report' AS kind, report_id AS id, {_SQL_FP.format(x='header')} AS fingerprint FROM hdr "
    f"UNION ALL SELECT 'template' AS kind, name AS id, {_SQL_FP.format(x='columns')} AS fingerprint "
    f"FROM report_templates")

SCHEMA_GATE_SQL = _report_sql(
    f"SELECT report_id, pos, header, cells FROM scan WHERE {_SQL_FP.format(x='header')} = (SELECT fp FROM tpl)")

SCHEMA_REJECTS_SQL = _report_sql(
    f"SELECT report_id, header, {_SQL_FP.format(x='header')} AS fingerprint FROM hdr "
    f"WHERE {_SQL_FP.format(x='header')} <> (SELECT fp FROM tpl)")

FLAG_INCOMPLETE_SQL = _report_sql(_flags_body(gated=False))

TRIM_INCOMPLETE_TAIL_SQL = _trim_sql(exact=False)

TRIM_INCOMPLETE_TAIL_EXACT_SQL = _trim_sql(exact=True)

DATE_SPAN_SQL = f"SELECT min(collected_date) AS first_date, max(collected_date) AS last_date FROM ({COMBINED_HISTORY_SQL})"

# Reference SQL (DuckDB) for union_history.
UNION_HISTORY_SQL = _report_sql(f""", w AS (SELECT s.*, fl.incomplete FROM scan s
  JOIN ({_flags_body(True)}) fl ON fl.report_id = s.report_id AND fl.pos = s.pos),
t AS (SELECT *, max(pos) FILTER (WHERE incomplete = 0) OVER (PARTITION BY report_id) AS l,
             max(pos) OVER (PARTITION BY report_id) AS last FROM w)
SELECT report_id, pos, header, cells FROM t
WHERE CASE WHEN l = last THEN true WHEN l IS NOT NULL THEN pos < l ELSE pos < last END""")
