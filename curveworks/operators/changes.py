"""Day-over-day settlement changes along the published history.

For each core instrument and contract month, every published settlement is
compared with the previous one that the same desk published for the same
contract (its previous report date that quotes it). Jumps and unchanged (stale) prices
show up here before they reach a desk.

The history is unpivoted to one row per (report row, instrument) and one
window runs per (desk, instrument, contract month). A contract trades for a
bounded number of days, so a window partition holds at most one row per
report date and never grows with the number of instruments or reports per
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.text import snake_name
from curveworks.operators.checks import series
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def curve_changes(history: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per published price of a core instrument with a known
    contract month: the price, the previous published price of the same
    desk, contract and instrument (ordered by collected date, then report and
    position), its date, and the change."""
    prices = {m: snake_name(h) for m, h in spec.price_headers().items()}
    long = history.select(
        "report_id", "pos", "collected_date", "month_rank",
        F.explode(F.array(*[F.struct(F.lit(m).alias("instrument"), F.col(c).alias("price"))
                            for m, c in prices.items()])).alias("p"),
    ).select("report_id", "pos", "collected_date", "month_rank", "p.instrument", "p.price")
    quoted = long.where(F.col("price").isNotNull() & F.col("month_rank").isNotNull())
    w = Window.partitionBy(series(F.col("report_id")), "instrument", "month_rank").orderBy(
        F.col("collected_date").asc_nulls_first(), "report_id", "pos")
    return (quoted
            .withColumn("prev_price", F.lag("price").over(w))
            .withColumn("prev_collected_date", F.lag("collected_date").over(w))
            .select("instrument", "month_rank", "collected_date", "report_id", "pos", "price",
                    "prev_collected_date", "prev_price", (F.col("price") - F.col("prev_price")).alias("change")))


def _curve_changes_sql() -> str:
    from curveworks.operators.history import COMBINED_HISTORY_SQL

    prices = {m: snake_name(h) for m, h in DEFAULT_SPEC.price_headers().items()}
    unpivot = " UNION ALL ".join(
        f"SELECT report_id, pos, collected_date, month_rank, '{m}' AS instrument, {c} AS price FROM h"
        for m, c in prices.items())
    return f"""
WITH h AS ({COMBINED_HISTORY_SQL}),
l AS ({unpivot}),
q AS (SELECT * FROM l WHERE price IS NOT NULL AND month_rank IS NOT NULL),
w AS (SELECT *, lag(price) OVER o AS prev_price, lag(collected_date) OVER o AS prev_collected_date FROM q
      WINDOW o AS (PARTITION BY regexp_replace(report_id, ' [^ ]*$', ''), instrument, month_rank ORDER BY collected_date NULLS FIRST, report_id, pos))
SELECT instrument, month_rank, collected_date, report_id, pos, price, prev_collected_date, prev_price,
       price - prev_price AS change
FROM w
"""


# Reference SQL (DuckDB) for curve_changes over the report_rows and
# report_templates views.
CURVE_CHANGES_SQL = _curve_changes_sql()
