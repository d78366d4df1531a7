"""What a later version of a snapshot changed against the version before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.dates import contract_month_rank
from curveworks.functions.prices import to_price
from curveworks.sources.snapshots import clean_quotes, gives_quotes, snapshot_manifest


def version_chain(manifest: DataFrame) -> DataFrame:
    """Each snapshot file with the next lower version present for its date and
    name: ``file_id``, ``previous_file_id`` (null for the lowest).

    Of files equal in date, name and version the one modified last counts (ties:
    the greater path).
    """
    single = manifest.groupBy("snapshot_date", "name", "version").agg(
        F.max_by("file_id", F.struct("modified_at", "path")).alias("file_id"))
    order = Window.partitionBy("snapshot_date", "name").orderBy("version")  # a date's versions, one small row each
    return single.select("file_id", F.lag("file_id").over(order).alias("previous_file_id"))


def quote_revisions(files: DataFrame, listing: DataFrame | None = None, header_lines: int = 2) -> DataFrame:
    """Quotes whose price differs between a version and the one before it:
    ``file_id``, ``metric_id``, ``month_rank``, ``previous_file_id``,
    ``old_price`` and ``new_price``.

    A quote is an instrument and a contract month, however the month is spelt;
    lines lacking either are left out, and of several lines the last counts. A
    price that is missing on one side only is a change. Files without quotes
    count as absent.

    Every file's quotes are read once and sent to the comparisons that it takes
    part in: as the new side of its own, and as the old side of the next.
    """
    present = files.where(gives_quotes(header_lines)).select("file_id")
    manifest = snapshot_manifest(files if listing is None else listing).join(present, "file_id", "left_semi")
    pairs = version_chain(manifest).where(F.col("previous_file_id").isNotNull())
    sides = pairs.select(F.explode(F.array(
        F.struct("file_id", F.col("file_id").alias("later"), F.col("previous_file_id").alias("earlier"), F.lit(True).alias("new")),
        F.struct(F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("later"),
                 F.col("previous_file_id").alias("earlier"), F.lit(False).alias("new")))).alias("s")).select("s.*")
    quotes = clean_quotes(files.join(sides.select("file_id"), "file_id", "left_semi"), header_lines)
    # A file's quotes stay together, so that neither the grouping nor the join moves them again.
    priced = (quotes.where(F.col("metric_id").isNotNull()).select("file_id", "line_no", "metric_id", "month", "prior_settle")
              .repartition("file_id")
              .select("file_id", "line_no", "metric_id", contract_month_rank(F.col("month")).alias("month_rank"),
                      to_price(F.col("prior_settle")).alias("price"))
              .groupBy("file_id", "metric_id", "month_rank").agg(F.max(F.struct("line_no", "price")).alias("last")))
    compared = priced.join(sides, "file_id").groupBy("later", "earlier", "metric_id", "month_rank").agg(
        F.max(F.when(~F.col("new"), F.col("last.price"))).alias("old_price"),
        F.max(F.when(F.col("new"), F.col("last.price"))).alias("new_price"), F.max("month_rank").alias("known_rank"))
    # A condition on the group's own rank would be worked out in the scan once more.
    return compared.where(F.col("known_rank").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        F.col("later").alias("file_id"), "metric_id", "month_rank", F.col("earlier").alias("previous_file_id"),
        "old_price", "new_price")
