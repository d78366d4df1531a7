"""Daily forward curves: long quotes of one snapshot pivoted into one row per
contract month with one price column per core instrument.

The whole shaping is one grouped aggregation keyed by (snapshot, month
label) followed by one window keyed by snapshot. Conditional aggregation
over the fixed instrument list stands in for a pivot, so no instrument
discovery job runs, and ``min_by`` picks each metadata field from the first
instrument in name order. Snapshots are bounded in size by the collector,
so neither the group nor the window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.dates import contract_month_rank, with_updated_fields
from curveworks.functions.prices import to_price
from curveworks.functions.text import snake_name
from curveworks.operators.quotes import first_by_instrument
from curveworks.spec import DEFAULT_SPEC, CurveSpec

# Curve columns that are not instrument prices, by report header.
META_HEADERS = {
    "Lookup-Key": "lookup_key",
    "Month": "month",
    "Month Rank": "month_rank",
    "Updated Time Zone": "updated_time_zone",
    "Collected Date": "collected_date",
    "Updated Date": "updated_date",
    "Updated Time": "updated_time",
}


def curve_headers(spec: CurveSpec = DEFAULT_SPEC) -> dict[str, str]:
    """Every report header a shaped curve can publish -> its column."""
    out = dict(META_HEADERS)
    for header in spec.price_headers().values():
        out[header] = snake_name(header)
    for header in spec.per_gallon:
        out[header] = snake_name(header)
    return out


def shape_curves(quotes: DataFrame, key: str = "file_id", spec: CurveSpec = DEFAULT_SPEC,
                 keep_rejected: bool = False) -> DataFrame:
    """Long quotes to wide curves, one row per (snapshot, month label).

    Output: ``key``, ``pos``, ``report_date`` (collected date of the pos 0
    row), ``_dup`` (1 when the snapshot repeats an instrument and label,
    which makes it unusable; such snapshots are dropped unless
    ``keep_rejected``) and every column of :func:`curve_headers`.
    """
    parsed = with_updated_fields(quotes.select(key, "metric_id", "month", "prior_settle", "updated", "collected_date"),
                                 "updated", {"date": "updated_date", "time_12": "updated_time",
                                             "zone": "updated_time_zone"})
    staged = parsed.select(key, "metric_id", "month", to_price(F.col("prior_settle")).alias("_price"),
                           "collected_date", "updated_date", "updated_time", "updated_time_zone")
    prices = [F.max(F.when(F.col("metric_id") == m, F.col("_price"))).alias(snake_name(h))
              for m, h in spec.price_headers().items()]
    meta = [first_by_instrument(F.col(c)).alias(c)
            for c in ("updated_time_zone", "collected_date", "updated_date", "updated_time")]
    grouped = staged.groupBy(key, "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.size(F.array_distinct(F.collect_list(F.struct("metric_id")))).alias("_k"),
        *prices, *meta,
    )
    ordered = Window.partitionBy(key).orderBy(F.col("month_rank").asc_nulls_last(), F.col("month").asc_nulls_last())
    whole = Window.partitionBy(key)
    curves = (
        grouped.withColumn("month_rank", contract_month_rank(F.col("month")))
        .withColumn("_dup", F.max((F.col("_n") > F.col("_k")).cast("int")).over(whole))
        .withColumn("pos", (F.row_number().over(ordered) - 1).cast("int"))
        .withColumn("report_date", F.first("collected_date").over(ordered))
        .withColumn("lookup_key", F.concat(F.col("collected_date"), F.lit(" - "), F.col("pos").cast("string")))
    )
    for header, (source, divisor) in spec.per_gallon.items():
        curves = curves.withColumn(snake_name(header), F.col(snake_name(source)) / F.lit(float(divisor)))
    if not keep_rejected:
        curves = curves.where(F.col("_dup") == 0)
    columns = list(dict.fromkeys(curve_headers(spec).values()))
    return curves.select(key, "pos", "report_date", "_dup", *columns)


def template_projection(curves: DataFrame, template, key: str = "file_id",
                        spec: CurveSpec = DEFAULT_SPEC, extra=()) -> DataFrame:
    """Exactly the template's columns, in its order, after ``key`` and
    ``pos``; each named by its header lower-cased with runs of other
    characters made '_'. A header the curve lacks is an error naming it."""
    available = curve_headers(spec)
    missing = [h for h in template if h not in available]
    if missing:
        raise ValueError(f"template names columns the curve lacks: {missing}")
    return curves.select(*extra, key, "pos", *[F.col(available[h]).alias(snake_name(h)) for h in template])


def template_columns(templates: DataFrame, name: str = "default") -> list[str]:
    """Ordered header list of one report template.

    A template is one row of the small template catalog; its column list is
    schema, so it is read on the driver to build the projection.
    """
    rows = templates.where(F.col("name") == name).select("columns").limit(2).collect()
    if not rows:
        raise ValueError(f"no report template named {name!r}")
    return list(rows[0]["columns"])


def daily_curve(quotes: DataFrame, template, key: str = "file_id", spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Usable snapshots shaped into curves and projected onto the template."""
    return template_projection(shape_curves(quotes, key, spec), template, key, spec)


def lookup_keys(pivoted: DataFrame, coalesced: DataFrame) -> DataFrame:
    """Calendar position and lookup key of every (file, month label) row.

    ``pivoted`` has one row per (file_id, month); ``coalesced`` gives each
    row's collected date. Positions count from 0 by contract rank (unknown
    months last), then label.
    """
    dates = coalesced.select("file_id", F.col("month").alias("_month"), "collected_date")
    rows = pivoted.select("file_id", "month").alias("p").join(
        dates.alias("d"), (F.col("p.file_id") == F.col("d.file_id")) & F.col("month").eqNullSafe(F.col("_month")),
        "left").select("p.file_id", "month", "collected_date")
    ordered = Window.partitionBy("file_id").orderBy(F.col("month_rank").asc_nulls_last(),
                                                    F.col("month").asc_nulls_last())
    return (rows.withColumn("month_rank", contract_month_rank(F.col("month")))
            .withColumn("ordinal", (F.row_number().over(ordered) - 1).cast("int"))
            .select("file_id", "month", "month_rank", "ordinal",
                    F.concat(F.col("collected_date"), F.lit(" - "), F.col("ordinal").cast("string"))
                    .alias("lookup_key")))


def _month_case(token: str) -> str:
    from curveworks.functions.dates import MONTH_ABBREVIATIONS
    arms = " ".join(f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(MONTH_ABBREVIATIONS, start=1))
    return f"(CASE {token} {arms} END)"


def _daily_curve_sql() -> str:
    from curveworks.sources.snapshots import CLEAN_QUOTES_SQL

    clock = "'(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])'"
    price = ("CASE WHEN regexp_full_match(prior_settle, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
             "THEN TRY_CAST(trim(prior_settle, ' \t\n\r\f' || chr(11)) AS DOUBLE) END")
    prices = ",\n    ".join(
        f"max(CASE WHEN metric_id = '{m}' THEN price END) AS {snake_name(h)}"
        for m, h in DEFAULT_SPEC.price_headers().items())
    meta = ",\n    ".join(
        f"arg_min({c}, metric_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in ("updated_time_zone", "collected_date", "updated_date", "updated_time"))
    return f"""
WITH q AS ({CLEAN_QUOTES_SQL}),
t AS (SELECT *, string_split(updated, ' ') AS tok FROM q),
p AS (
  SELECT *, len(tok) >= 3 AND regexp_full_match(tok[1], {clock}) AS ok,
         TRY_CAST(split_part(tok[1], ':', 1) AS INTEGER) AS hh, TRY_CAST(split_part(tok[1], ':', 2) AS INTEGER) AS mi
  FROM t
),
u AS (
  SELECT file_id, metric_id, month, {price} AS price, collected_date,
    CASE WHEN updated IS NULL THEN NULL WHEN ok
         THEN tok[-1] || '-' || coalesce({_month_case('tok[-2]')}, 'None') || '-' || tok[-3] ELSE '_' END AS updated_date,
    CASE WHEN updated IS NULL THEN NULL WHEN ok
         THEN lpad(CAST(CASE WHEN hh % 12 = 0 THEN 12 ELSE hh % 12 END AS VARCHAR), 2, '0') || ':'
              || lpad(CAST(mi AS VARCHAR), 2, '0') || ' ' || CASE WHEN hh < 12 THEN 'AM' ELSE 'PM' END
         ELSE '-' END AS updated_time,
    CASE WHEN updated IS NULL THEN NULL WHEN ok THEN tok[2] ELSE '-' END AS updated_time_zone
  FROM p
),
bad AS (SELECT DISTINCT file_id FROM q GROUP BY file_id, metric_id, month HAVING count(*) > 1),
g AS (
  SELECT file_id, month,
    {prices},
    {meta}
  FROM u WHERE file_id NOT IN (SELECT file_id FROM bad)
  GROUP BY file_id, month
),
r AS (
  SELECT *, CASE WHEN contains(month, '-') THEN string_split(month, '-') ELSE string_split(month, ' ') END AS mp FROM g
),
k AS (
  SELECT *, regexp_full_match(mp[1], '[0-9]+') AS yf FROM r
),
ranked AS (
  SELECT *, CASE WHEN len(mp) = 2 THEN TRY_CAST('20' || right(CASE WHEN yf THEN mp[1] ELSE mp[2] END, 2)
        || {_month_case("upper(left(CASE WHEN yf THEN mp[2] ELSE mp[1] END, 1)) || lower(substr(CASE WHEN yf THEN mp[2] ELSE mp[1] END, 2))")}
        AS INTEGER) END AS month_rank
  FROM k
),
o AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY month_rank NULLS LAST, month) - 1 AS INTEGER) AS pos
  FROM ranked
)
SELECT file_id, pos, collected_date || ' - ' || CAST(pos AS VARCHAR) AS lookup_key, month, month_rank,
       brent, gasoline_rbob, nyh_ulsd_heating_oil, usgc_hsfo_bbl, usgc_ulsd, wti,
       updated_time_zone, collected_date, updated_date, updated_time, usgc_hsfo_bbl / 42.0 AS usgc_hsfo
FROM o
"""


# Reference SQL (DuckDB) for daily_curve with the default template, over the
# snapshot_files view.
DAILY_CURVE_SQL = _daily_curve_sql()
