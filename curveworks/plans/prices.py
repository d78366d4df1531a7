"""One store of settlement prices from everything ever captured.

A price is known by instrument, contract month and collected date. The store
keeps the latest capture's price, and the lowest and highest of all captures,
so that disagreements show. What it keeps can be merged in any order, in parts
and repeatedly: a merge rewrites only the months that the new captures touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.functions import contract_month_rank, to_price
from curveworks.operators.checks import long_prices
from curveworks.session import path_exists
from curveworks.sources import pages as pg
from curveworks.sources.snapshots import clean_quotes
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC, CurveSpec

KEY = ["metric_id", "month_rank", "collected_date"]
PRICES = "price double, source string, source_id bigint, low_price double, high_price double"
STORE = f"metric_id string, month_rank int, collected_date string, {PRICES}, stamp string, row int, collected_month string"


def _captures(rows: DataFrame, source: str, source_id: str, row: str) -> DataFrame:
    """The rows that hold a price and all of its key."""
    fields = F.struct(
        "metric_id", contract_month_rank(F.col("month")).alias("month_rank"), "collected_date",
        to_price(F.col("prior_settle")).alias("price"), F.lit(source).alias("source"), F.col(source_id).alias("source_id"),
        F.coalesce("collected_timestamp", F.lit("")).alias("stamp"), F.col(row).alias("row"))
    # Unpacked from an array, so that the check for nulls doesn't work the fields out once more in the scan.
    return rows.select(F.inline(F.array(fields))).dropna()


def page_captures(rows: DataFrame) -> DataFrame:
    """Prices of raw snapshot rows that come from pages."""
    return _captures(rows, "page", "page_id", "row_pos")


def file_captures(files: DataFrame) -> DataFrame:
    """Prices of snapshot files; a file without capture times has the earliest."""
    return _captures(clean_quotes(files, optional=("collected_timestamp",)), "file", "file_id", "line_no")


def all_captures(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The prices of all stored pages, and those of all stored files."""
    return (page_captures(pg.ingest_pages(pg.first_tables(read_table(spark, root, "quote_pages")))),
            file_captures(read_table(spark, root, "snapshot_files")))


def latest_prices(captures: DataFrame) -> DataFrame:
    """One row per key. The latest capture time (as text) counts, then pages
    before files, the higher id and the later row. ``captures`` may hold rows of
    this result, which count for all captures behind them."""
    if "low_price" not in captures.columns:
        captures = captures.withColumns({"low_price": F.col("price"), "high_price": F.col("price")})
    # 'page' is the greater of the two texts.
    best = F.max(F.struct("stamp", "source", "source_id", "row", "price")).alias("best")
    return captures.groupBy(*KEY).agg(best, F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price")).select(
        *KEY, "best.price", "best.source", "best.source_id", "low_price", "high_price", "best.stamp", "best.row")


def merge_prices(spark: SparkSession, captures: DataFrame, dest: str) -> None:
    """Merge ``captures`` into the store ``dest``, which has a partition per
    month of the collected date."""
    month = F.substring("collected_date", 1, 7)
    new = latest_prices(captures).withColumn("collected_month", month).persist()
    try:
        merged = new
        if path_exists(spark, dest):
            touched = spark.read.schema(STORE).parquet(dest).join(new.select("collected_month").distinct(), "collected_month", "left_semi")
            merged = latest_prices(new.unionByName(touched)).withColumn("collected_month", month)
        (merged.repartition("collected_month", "metric_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("collected_month").parquet(dest))
    finally:
        new.unpersist()


def stored_prices(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(STORE).parquet(dest).select(*KEY, "price", "source", "source_id", "low_price", "high_price")


def history_audit(history: DataFrame, captures: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Every price of the history with a ``status``: 'confirmed' if any capture
    of its key has exactly this price, 'different' if there are only others,
    'no_capture' if there are none. ``captured_price`` is the latest capture's."""
    prices = long_prices(history, spec).where("price is not null").select("report_id", "pos", *KEY, "price")
    latest = latest_prices(captures).select(*KEY, F.col("price").alias("captured_price"))
    same = captures.select(*KEY, "price").distinct().withColumn("same", F.lit(True))
    status = F.when(F.col("same"), "confirmed").when(F.col("captured_price").isNotNull(), "different").otherwise("no_capture")
    return prices.join(latest, KEY, "left").join(same, [*KEY, "price"], "left").select(
        "report_id", "pos", "metric_id", "price", "captured_price", status.alias("status"))
