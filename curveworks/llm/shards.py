"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; no table
of shards is kept. With one more shard, a key either stays or moves to the
new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged
from curveworks.session import ship_package


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key.

    Each key jumps ahead to the next shard count at which it would move, and
    stays where its last jump within ``shards`` took it.
    """
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        shard[going] = ahead[going]
        keys[going] = keys[going] * np.uint64(2862933555777941757) + np.uint64(1)
        part = ((keys[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[going] = ((shard[going] + 1) * (2.0**31 / part)).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; a null key has one like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def pick(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return pick(F.xxhash64(key))


def number_rows(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without a gap.

    A shard's rows are dealt into pieces by hash of the row; each piece is
    numbered alone and starts where the pieces before it end, so no task ever
    holds a whole shard. ``rows`` should be narrow: they are staged, which
    fixes what is counted and what is numbered.
    """
    spark = rows.sparkSession
    pieces = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = rows.columns
    dealt = staged(rows.select(F.struct(*names).alias("row")).withColumns(
        {"in_shard": F.col(f"row.{shard}"), "piece": F.pmod(F.xxhash64("row", F.lit(7)), F.lit(pieces)),
         "order": F.col(f"row.{key}")}), "dealt-rows")
    sizes = dealt.groupBy("in_shard", "piece").count()
    before = Window.partitionBy("in_shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("in_shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("in_shard", "piece").orderBy("order")
    numbered = dealt.withColumn("number", F.row_number().over(own) - 1).join(starts, ["in_shard", "piece"])
    return numbered.select("row.*", (F.col("number") + F.col("start")).cast("long").alias(slot))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, with the size and checksum
    of its text, and the shard it would have if there were one more."""
    ship_package(spark)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return number_rows(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
