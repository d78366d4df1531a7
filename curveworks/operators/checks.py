"""Checks of quotes and of the published history, and the front-month series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions import parse_updated
from curveworks.functions.text import snake_name
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def series(report_id: Column) -> Column:
    """The desk's name: a report's id without its last space and what follows it (the date)."""
    return F.regexp_replace(report_id, " [^ ]*$", "")


def real_date(text: Column, pattern: str) -> Column:
    """A text that matches ``pattern`` as a date; null if it doesn't, or if there is no such day."""
    return F.when(text.rlike(pattern), F.try_to_date(text, "yyyy-M-d"))


def stale_quotes(quotes: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Quotes whose update stamp is more than ``max_lag_days`` calendar days
    older than their collected date. Lines without two real dates are left out."""
    pattern = r"^\d{4}-\d{1,2}-\d{1,2}$"
    rows = quotes.select("file_id", "line_no", "metric_id", "month",
                         real_date(parse_updated(F.col("updated"))["date"], pattern).alias("updated_date"),
                         real_date(F.col("collected_date"), pattern).alias("collected_date"))
    return rows.withColumn("lag_days", F.datediff("collected_date", "updated_date")).where(
        F.col("lag_days") > max_lag_days)


def history_gaps(history: DataFrame, holidays: tuple = ()) -> DataFrame:
    """Business days without a published report, between the first and the last
    published date, with the published dates around them. ``holidays`` are
    dates that are no business days."""
    published = history.select(real_date(F.col("collected_date"), r"^\d{4}-\d{2}-\d{2}$").alias("previous_date")).where(
        "previous_date is not null").distinct()
    # One row per calendar day at most.
    pairs = published.withColumn("next_date", F.lead("previous_date").over(Window.orderBy("previous_date")))
    days = pairs.where(F.datediff("next_date", "previous_date") > 1).select(
        F.explode(F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))).alias("gap_date"),
        "previous_date", "next_date").where(F.weekday("gap_date") < 5)
    return days.where(~F.col("gap_date").isin(*holidays)) if holidays else days


def long_prices(history: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per history row and core instrument, with its quoted price."""
    prices = F.array(*[F.struct(F.lit(m).alias("metric_id"), F.col(snake_name(h)).alias("price"))
                       for m, h in spec.price_headers().items()])
    return history.select("report_id", "pos", "month", "month_rank", "collected_date", F.inline(prices))


def curve_shape_checks(history: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Contract months without a price while the rows before and after have one."""
    order = Window.partitionBy("report_id", "metric_id").orderBy("pos")
    step = F.struct("pos", "price")
    rows = long_prices(history, spec).withColumns({"before": F.lag(step).over(order), "after": F.lead(step).over(order)})
    gap = (F.col("price").isNull() & F.col("before.price").isNotNull() & F.col("after.price").isNotNull()
           & (F.col("before.pos") == F.col("pos") - 1) & (F.col("after.pos") == F.col("pos") + 1))
    return rows.where(gap).select("report_id", "pos", "metric_id", "month", F.col("before.price").alias("previous_price"),
                                  F.col("after.price").alias("next_price"))


def front_month_series(history: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Each desk's price of the first priced contract month per report and
    instrument; ``rolled`` marks a change of that month from the report before
    (null for the first report, or where a month isn't known)."""
    first = F.min_by(F.struct("month", "month_rank", "collected_date", "price"), "pos").alias("first")
    rows = (long_prices(history, spec).where("price is not null").groupBy("report_id", "metric_id").agg(first)
            .select(series(F.col("report_id")).alias("series"), "metric_id", "report_id", "first.*"))
    order = Window.partitionBy("series", "metric_id").orderBy(F.col("collected_date").asc_nulls_first(), "report_id")
    return rows.select("series", "metric_id", "report_id", "collected_date", "month", "month_rank", "price",
                       (F.lag("month_rank").over(order) != F.col("month_rank")).alias("rolled"))
