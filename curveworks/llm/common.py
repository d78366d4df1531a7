"""What the corpus operators share: table access and staged intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from curveworks.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch area and read it back.

    The files outlive lost executors, so whatever follows never recomputes
    what came before. ``codec`` compresses them; whole texts are worth "zstd".
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_chunks(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of ``texts`` holding about ``most`` characters each;
    a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
