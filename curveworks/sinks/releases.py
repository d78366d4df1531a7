"""Releases: several tables that readers see together or not at all.

A release is written aside in full and then moved into place as one numbered
folder, so a single rename shows all its tables. Readers take the highest
number. Whatever fails before that leaves the release before it current, and
older releases stay readable. The folder's file system must rename folders in
one step, as HDFS and local disks do.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curveworks.session import file_system

#: How often a number that another writer took meanwhile is given up for the next.
ATTEMPTS = 100


def release_numbers(spark: SparkSession, dest: str) -> list[int]:
    """The numbers of the releases in ``dest``, in ascending order."""
    fs, path = file_system(spark, dest)
    if not fs.exists(path(dest)):
        return []
    return sorted(int(m[1]) for s in fs.listStatus(path(dest)) if (m := re.fullmatch(r"release-(\d+)", s.getPath().getName())))


def current_release(spark: SparkSession, dest: str) -> str | None:
    """The folder of the newest whole release; none if nothing was published yet."""
    numbers = release_numbers(spark, dest)
    return f"{dest}/release-{numbers[-1]}" if numbers else None


def publish_release(spark: SparkSession, dest: str, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> str:
    """Write ``tables`` and publish them together; return the release's folder.

    Each table is given by a function of those written before it (by name, as
    read back), so that what builds on another table needn't work it out again.
    Only one writer can claim a number; another one takes the next.
    """
    aside = f"{dest}/_writing/{uuid.uuid4().hex}"
    written: dict[str, DataFrame] = {}
    for name, build in tables.items():
        df = build(written)
        df.write.parquet(f"{aside}/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{aside}/{name}")
    fs, path = file_system(spark, dest)
    number = max(release_numbers(spark, dest), default=0)
    for _ in range(ATTEMPTS):
        number += 1
        if fs.createNewFile(path(f"{dest}/_claims/{number}")):
            if not fs.rename(path(aside), path(f"{dest}/release-{number}")):
                raise OSError(f"release {number} can't be published in {dest}; its tables are in {aside}")
            return f"{dest}/release-{number}"
    raise OSError(f"no free release number in {dest}; the tables are in {aside}")
