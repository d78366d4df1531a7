"""Operators over long quotes: one row per snapshot line.

Input rows carry ``file_id``, ``line_no``, ``metric_id``, ``month``,
``prior_settle``, ``updated`` and ``collected_date`` (see
:func:`curveworks.sources.snapshots.clean_quotes`). Grouping is always per
snapshot file, whose size the collector bounds, so no group can grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.dates import (
    contract_month_rank,
    month_number,
    parse_updated,
    standardize_date,
    with_updated_fields,
)
from curveworks.functions.prices import to_price

UPDATED_PARTS = ("last_updated_date", "last_updated_time_military", "last_updated_time_local",
                 "last_updated_time_zone")


def split_column(quotes: DataFrame, column: str = "updated", parts=UPDATED_PARTS,
                 func=parse_updated, drop_source: bool = True) -> DataFrame:
    """Replace ``column`` by the fields of ``func(column)``, placed after the
    other columns. ``func`` is any ``Column -> struct Column`` (a native
    expression or a pandas UDF). Adds columns, never rows."""
    cols = [c for c in quotes.columns if not (drop_source and c == column)]
    if func is parse_updated:
        names = dict(zip(("date", "time_24", "time_12", "zone"), parts))
        return with_updated_fields(quotes, column, names).select(*cols, *parts)
    out = quotes.withColumn("_parsed", func(F.col(column)))
    fields = out.schema["_parsed"].dataType.fieldNames()
    return out.select(*cols, *[F.col("_parsed")[f].alias(p) for f, p in zip(fields, parts)])


def first_by_instrument(value: Column, metric: Column | None = None,
                        tie: Column | None = None) -> Column:
    """Aggregate: the first non-null ``value`` taking instruments in ascending
    code-point order of their name (null names last, then ``tie``)."""
    metric = F.col("metric_id") if metric is None else metric
    order = F.struct(metric.isNull(), metric, *( [tie] if tie is not None else []))
    return F.min_by(value, F.when(value.isNotNull(), order))


def coalesce_columns(quotes: DataFrame, column: str = "collected_date") -> DataFrame:
    """Per (file, month label): the first non-null ``column`` among the
    instruments quoted for the label, in instrument name order."""
    return quotes.groupBy("file_id", "month").agg(
        first_by_instrument(F.col(column), tie=F.col("line_no")).alias(column))


# Output name and source field of each coalesced metadata column.
COALESCED_FIELDS = (
    ("updated_time_zone", "last_updated_time_zone"),
    ("collected_date", "collected_date"),
    ("updated_date", "last_updated_date"),
    ("updated_time", "last_updated_time_local"),
)


def coalesce_by_pattern(split_quotes: DataFrame, fields=COALESCED_FIELDS) -> DataFrame:
    """Per (file, month label): each update and collection field collapsed
    separately to its first non-null value by instrument name priority.
    Sentinels count as values."""
    return split_quotes.groupBy("file_id", "month").agg(
        *[first_by_instrument(F.col(src), tie=F.col("line_no")).alias(out) for out, src in fields])


def duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Every (file, instrument, month label) key found on two or more lines;
    a null is a value like any other."""
    return (quotes.groupBy("file_id", "metric_id", "month").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


PIVOT_FIELDS = ("prior_settle", "collected_date", "last_updated_date", "last_updated_time_local",
                "last_updated_time_zone")


def pivot_curves(split_quotes: DataFrame, fields=PIVOT_FIELDS) -> DataFrame:
    """Long quotes to one row per (file, month label) with one map per field
    from instrument to value. Files that repeat a key give no rows.

    Maps hold every instrument quoted for the label (null values kept), so
    the pivot needs no instrument list and no discovery pass.
    """
    n_lines = F.count(F.lit(1))
    n_keys = F.size(F.array_distinct(F.collect_list(F.struct("metric_id"))))

    def instrument_map(f):
        entries = F.collect_list(F.when(F.col("metric_id").isNotNull(), F.struct("metric_id", F.col(f))))
        # A label quoted twice by one instrument gets no map (its file is dropped below).
        return F.when(n_lines == n_keys, F.map_from_entries(entries))

    grouped = split_quotes.groupBy("file_id", "month").agg(
        n_lines.alias("_n"), n_keys.alias("_k"), *[instrument_map(f).alias(f) for f in fields])
    bad = F.max((F.col("_n") > F.col("_k")).cast("int")).over(Window.partitionBy("file_id"))
    return grouped.withColumn("_bad", bad).where(F.col("_bad") == 0).select("file_id", "month", *fields)


def month_ranks(quotes: DataFrame) -> DataFrame:
    """Each distinct non-null month label with its contract rank."""
    return (quotes.select("month").where(F.col("month").isNotNull()).distinct()
            .select("month", contract_month_rank(F.col("month")).alias("month_rank")))


def month_tokens(quotes: DataFrame) -> DataFrame:
    """The distinct month tokens of update stamps (second-to-last token of
    stamps with at least two) and their month numbers."""
    tokens = F.split(F.col("updated"), " ", -1)
    return (quotes.where(F.size(tokens) >= 2)
            .select(F.get(tokens, F.size(tokens) - 2).alias("token")).distinct()
            .select("token", month_number(F.col("token")).alias("number")))


def parsed_updates(quotes: DataFrame) -> DataFrame:
    """Every line's update stamp split into date, 24-hour time, 12-hour time
    and zone."""
    names = {"date": "date", "time_24": "time_24", "time_12": "time_12", "zone": "zone"}
    return with_updated_fields(quotes.select("file_id", "line_no", "updated"), "updated", names)


def prices(quotes: DataFrame) -> DataFrame:
    """Every line's settlement text and its price."""
    return quotes.select("file_id", "line_no", "prior_settle", to_price(F.col("prior_settle")).alias("price"))


def per_gallon_prices(quotes: DataFrame, per_gallon=None) -> DataFrame:
    """Per-barrel settlements converted to per-gallon prices, unrounded, for
    the instruments a spec quotes per gallon (USGC-HSFO by default)."""
    from curveworks.spec import DEFAULT_SPEC

    per_gallon = DEFAULT_SPEC.per_gallon if per_gallon is None else per_gallon
    divisors = {name: divisor for name, (_, divisor) in per_gallon.items()}
    divisor = F.coalesce(*[F.when(F.col("metric_id") == m, F.lit(float(d))) for m, d in divisors.items()])
    price = to_price(F.col("prior_settle"))
    return (quotes.where(F.col("metric_id").isin(*divisors))
            .select("file_id", "line_no", "metric_id", "month", price.alias("price_per_barrel"),
                    (price / divisor).alias("price_per_gallon")))


# Internal names of the curve's non-price columns, as the shaping step
# names them before display.
PLAIN_CURVE_NAMES = ("Lookup-Key", "month", "month_rank", "updated_time_zone", "collected_date", "updated_date",
                     "updated_time")


def display_names(quotes: DataFrame, overrides=None) -> DataFrame:
    """Each internal curve column name and its published display name:
    ``prior_settle: {instrument}`` for every instrument quoted (upper-cased,
    then the fixed overrides) and the plain column names (title-cased with
    '_' as space)."""
    from curveworks.functions.text import title_words
    from curveworks.spec import DISPLAY_OVERRIDES

    overrides = DISPLAY_OVERRIDES if overrides is None else overrides
    mapping = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
    metrics = quotes.select("metric_id").where(F.col("metric_id").isNotNull()).distinct()
    up = F.upper("metric_id")
    prices = metrics.select(F.concat(F.lit("prior_settle: "), F.col("metric_id")).alias("internal_name"),
                            F.coalesce(F.try_element_at(mapping, up), up).alias("display_name"))
    plain = metrics.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("internal_name"), F.lit(title_words(n)).alias("display_name"))
        for n in PLAIN_CURVE_NAMES])))
    return prices.unionByName(plain)


def sort_by_contract(quotes: DataFrame) -> DataFrame:
    """Each instrument's lines of a file in calendar order of contract month
    (unknown months last, then label, then line)."""
    rank = contract_month_rank(F.col("month"))
    w = Window.partitionBy("file_id", "metric_id").orderBy(
        F.col("month_rank").asc_nulls_last(), F.col("month").asc_nulls_last(), "line_no")
    return (quotes.select("file_id", "line_no", "metric_id", "month", rank.alias("month_rank"))
            .withColumn("contract_pos", (F.row_number().over(w) - 1).cast("int")))


def field_faults(quotes: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Per field, whether the strict parser would fail on a line's text, and that text."""
    price, month = F.col("prior_settle"), F.col("month")
    raw_date = F.col("collected_date_raw") if "collected_date_raw" in quotes.columns else F.col("collected_date")
    return {
        "prior_settle": (price.isNotNull() & (price != "-") & to_price(price).isNull(), price),
        "month": (contract_month_rank(month).isNull(), month),
        "collected_date": (standardize_date(raw_date).isNull(), raw_date),
        "updated": (F.col("updated").isNull(), F.col("updated")),
    }


def quote_rejects(quotes: DataFrame) -> DataFrame:
    """Every (line, field) the strict parser would fail on, with its text:
    an unreadable price, an unknown contract month, an unusable collected
    date, or a missing update stamp."""
    checks = F.array(*[F.when(bad, F.struct(F.lit(field).alias("field"), text.alias("value")))
                       for field, (bad, text) in field_faults(quotes).items()])
    return (quotes.select("file_id", "line_no", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("r"))
            .select("file_id", "line_no", "r.field", "r.value"))


def overnight_captures(quotes: DataFrame) -> DataFrame:
    """Files whose lines carry two or more distinct collected dates."""
    return (quotes.where(F.col("collected_date").isNotNull())
            .groupBy("file_id").agg(
                F.size(F.collect_set("collected_date")).cast("int").alias("n_dates"),
                F.min("collected_date").alias("first_date"), F.max("collected_date").alias("last_date"))
            .where(F.col("n_dates") >= 2))


# ---- reference SQL (DuckDB) over the snapshot_files view, used to test the
# operators above; each builds on the quote lines of clean_quotes.

_SQL_MONTHS = " ".join(f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(
    ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"), start=1))
_SQL_CLOCK = "'(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])'"


def _sql_month(token: str) -> str:
    return f"(CASE {token} {_SQL_MONTHS} END)"


def _sql_price(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)")


def _sql_rank(label: str) -> str:
    parts = f"(CASE WHEN contains({label}, '-') THEN string_split({label}, '-') ELSE string_split({label}, ' ') END)"
    yf = f"regexp_full_match({parts}[1], '[0-9]+')"
    year = f"right(CASE WHEN {yf} THEN {parts}[1] ELSE {parts}[2] END, 2)"
    mon = f"(CASE WHEN {yf} THEN {parts}[2] ELSE {parts}[1] END)"
    title = f"upper(left({mon}, 1)) || lower(substr({mon}, 2))"
    return f"(CASE WHEN len({parts}) = 2 THEN TRY_CAST('20' || {year} || {_sql_month(title)} AS INTEGER) END)"


def _over_quotes(body: str) -> str:
    from curveworks.sources.snapshots import CLEAN_QUOTES_SQL
    return f"WITH q AS ({CLEAN_QUOTES_SQL}) {body}"


PRICES_SQL = _over_quotes(f"SELECT file_id, line_no, prior_settle, {_sql_price('prior_settle')} AS price FROM q")

PARSED_UPDATES_SQL = _over_quotes(f"""
, t AS (SELECT file_id, line_no, updated, string_split(updated, ' ') AS tok FROM q),
p AS (SELECT *, len(tok) >= 3 AND regexp_full_match(tok[1], {_SQL_CLOCK}) AS ok,
             TRY_CAST(split_part(tok[1], ':', 1) AS INTEGER) AS hh,
             TRY_CAST(split_part(tok[1], ':', 2) AS INTEGER) AS mi FROM t)
SELECT file_id, line_no, updated,
  CASE WHEN updated IS NULL THEN NULL WHEN ok
       THEN tok[-1] || '-' || coalesce({_sql_month('tok[-2]')}, 'None') || '-' || tok[-3] ELSE '_' END AS date,
  CASE WHEN updated IS NULL THEN NULL WHEN ok THEN tok[1] ELSE '-' END AS time_24,
  CASE WHEN updated IS NULL THEN NULL WHEN ok
       THEN lpad(CAST(CASE WHEN hh % 12 = 0 THEN 12 ELSE hh % 12 END AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(mi AS VARCHAR), 2, '0') || ' ' || CASE WHEN hh < 12 THEN 'AM' ELSE 'PM' END
       ELSE '-' END AS time_12,
  CASE WHEN updated IS NULL THEN NULL WHEN ok THEN tok[2] ELSE '-' END AS zone
FROM p
""")

MONTH_RANKS_SQL = _over_quotes(
    f"SELECT month, {_sql_rank('month')} AS month_rank FROM (SELECT DISTINCT month FROM q WHERE month IS NOT NULL)")

MONTH_TOKENS_SQL = _over_quotes(f"""
SELECT token, {_sql_month('token')} AS number FROM (
  SELECT DISTINCT string_split(updated, ' ')[-2] AS token FROM q WHERE len(string_split(updated, ' ')) >= 2)
""")

DUPLICATE_QUOTES_SQL = _over_quotes("""
SELECT file_id, metric_id, month, count(*) AS n FROM q GROUP BY file_id, metric_id, month HAVING count(*) > 1
""")

COALESCE_COLUMNS_SQL = _over_quotes("""
SELECT file_id, month,
       arg_min(collected_date, (metric_id IS NULL, coalesce(metric_id, ''), line_no))
         FILTER (WHERE collected_date IS NOT NULL) AS collected_date
FROM q GROUP BY file_id, month
""")

OVERNIGHT_CAPTURES_SQL = _over_quotes("""
SELECT file_id, CAST(count(DISTINCT collected_date) AS INTEGER) AS n_dates,
       min(collected_date) AS first_date, max(collected_date) AS last_date
FROM q WHERE collected_date IS NOT NULL GROUP BY file_id HAVING count(DISTINCT collected_date) >= 2
""")

SORT_BY_CONTRACT_SQL = _over_quotes(f"""
, r AS (SELECT file_id, line_no, metric_id, month, {_sql_rank('month')} AS month_rank FROM q)
SELECT *, CAST(row_number() OVER (PARTITION BY file_id, metric_id
                                  ORDER BY month_rank NULLS LAST, month NULLS LAST, line_no) - 1 AS INTEGER)
          AS contract_pos
FROM r
""")

_SQL_PARSED = f"""
, t AS (SELECT *, string_split(updated, ' ') AS tok FROM q),
p AS (SELECT *, len(tok) >= 3 AND regexp_full_match(tok[1], {_SQL_CLOCK}) AS ok,
             TRY_CAST(split_part(tok[1], ':', 1) AS INTEGER) AS hh,
             TRY_CAST(split_part(tok[1], ':', 2) AS INTEGER) AS mi FROM t),
s AS (SELECT file_id, line_no, metric_id, month, prior_settle, collected_date,
  CASE WHEN updated IS NULL THEN NULL WHEN ok
       THEN tok[-1] || '-' || coalesce({_sql_month('tok[-2]')}, 'None') || '-' || tok[-3] ELSE '_' END
       AS last_updated_date,
  CASE WHEN updated IS NULL THEN NULL WHEN ok THEN tok[1] ELSE '-' END AS last_updated_time_military,
  CASE WHEN updated IS NULL THEN NULL WHEN ok
       THEN lpad(CAST(CASE WHEN hh % 12 = 0 THEN 12 ELSE hh % 12 END AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(mi AS VARCHAR), 2, '0') || ' ' || CASE WHEN hh < 12 THEN 'AM' ELSE 'PM' END
       ELSE '-' END AS last_updated_time_local,
  CASE WHEN updated IS NULL THEN NULL WHEN ok THEN tok[2] ELSE '-' END AS last_updated_time_zone
FROM p)
"""


def _sql_first(col: str) -> str:
    return f"arg_min({col}, (metric_id IS NULL, coalesce(metric_id, ''), line_no)) FILTER (WHERE {col} IS NOT NULL)"


SPLIT_COLUMN_SQL = _over_quotes(_SQL_PARSED + " SELECT * FROM s")

COALESCE_BY_PATTERN_SQL = _over_quotes(_SQL_PARSED + f"""
SELECT file_id, month, {_sql_first('last_updated_time_zone')} AS updated_time_zone,
       {_sql_first('collected_date')} AS collected_date, {_sql_first('last_updated_date')} AS updated_date,
       {_sql_first('last_updated_time_local')} AS updated_time
FROM s GROUP BY file_id, month
""")

LOOKUP_KEY_SQL = _over_quotes(f"""
, bad AS (SELECT DISTINCT file_id FROM q GROUP BY file_id, metric_id, month HAVING count(*) > 1),
g AS (SELECT file_id, month, {_sql_first('collected_date')} AS collected_date, {_sql_rank('month')} AS month_rank
      FROM q WHERE file_id NOT IN (SELECT file_id FROM bad) GROUP BY file_id, month),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY month_rank NULLS LAST, month NULLS LAST) - 1
                     AS INTEGER) AS ordinal FROM g)
SELECT file_id, month, month_rank, ordinal, collected_date || ' - ' || CAST(ordinal AS VARCHAR) AS lookup_key FROM o
""")


def _quote_rejects_sql() -> str:
    from curveworks.sources.snapshots import _sql_standardized, clean_quotes_sql

    return f"""
WITH q AS ({clean_quotes_sql(with_raw_date=True)})
SELECT file_id, line_no, 'prior_settle' AS field, prior_settle AS value FROM q
  WHERE prior_settle IS NOT NULL AND prior_settle <> '-' AND {_sql_price('prior_settle')} IS NULL
UNION ALL SELECT file_id, line_no, 'month', month FROM q WHERE {_sql_rank('month')} IS NULL
UNION ALL SELECT file_id, line_no, 'collected_date', raw_date FROM q WHERE {_sql_standardized('raw_date')} IS NULL
UNION ALL SELECT file_id, line_no, 'updated', updated FROM q WHERE updated IS NULL
"""


QUOTE_REJECTS_SQL = _quote_rejects_sql()


def _display_names_sql() -> str:
    from curveworks.functions.text import title_words
    from curveworks.spec import DISPLAY_OVERRIDES

    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DISPLAY_OVERRIDES.items())
    plain = " UNION ALL ".join(f"SELECT '{n}', '{title_words(n)}'" for n in PLAIN_CURVE_NAMES)
    return _over_quotes(f"""
SELECT 'prior_settle: ' || metric_id AS internal_name, CASE upper(metric_id) {arms} ELSE upper(metric_id) END
       AS display_name
FROM (SELECT DISTINCT metric_id FROM q WHERE metric_id IS NOT NULL)
UNION ALL {plain}
""")


DISPLAY_COLUMNS_SQL = _display_names_sql()

PER_GALLON_PRICES_SQL = _over_quotes(f"""
SELECT file_id, line_no, metric_id, month, {_sql_price('prior_settle')} AS price_per_barrel,
       {_sql_price('prior_settle')} / 42.0 AS price_per_gallon
FROM q WHERE metric_id = 'USGC-HSFO'
""")


def _pivot_curves_sql() -> str:
    fields = {"prior_settle": "prior_settle", "collected_date": "collected_date",
              "last_updated_date": "last_updated_date", "last_updated_time_local": "last_updated_time_local",
              "last_updated_time_zone": "last_updated_time_zone"}
    maps = ",\n  ".join(
        f"map_from_entries(list(struct_pack(k := metric_id, v := {c})) FILTER (WHERE metric_id IS NOT NULL)) AS {out}"
        for out, c in fields.items())
    return _over_quotes(_SQL_PARSED + f"""
, bad AS (SELECT DISTINCT file_id FROM q GROUP BY file_id, metric_id, month HAVING count(*) > 1)
SELECT file_id, month,
  {maps}
FROM s WHERE file_id NOT IN (SELECT file_id FROM bad) GROUP BY file_id, month
""")


PIVOT_CURVES_SQL = _pivot_curves_sql()
