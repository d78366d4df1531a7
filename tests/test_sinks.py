"""Publishing: reruns replace only their own reports, fallbacks, appends."""

import os

import pytest

from curveworks import jobs
from curveworks.plans.curves import template_columns


def test_raw_snapshot_round_trip(spark, sf0001, scratch):
    back = jobs.raw_snapshot_sink(spark, sf0001, dest=scratch)
    rows = jobs.ingest_pages(spark, sf0001)
    cols = [c for c in rows.columns if c != "page_id"]
    assert sorted(back.select(*cols).collect()) == sorted(rows.select(*cols).collect())
    with pytest.raises(FileExistsError):
        jobs.raw_snapshot_sink(spark, sf0001, dest=scratch)


def test_two_names_share_a_snapshot_date(spark, sf0001, scratch):
    first = jobs.raw_snapshot_sink(spark, sf0001, dest=scratch).count()
    both = jobs.raw_snapshot_sink(spark, sf0001, dest=scratch, name="Desk: 2/3")
    assert {r["name"]: r["count"] for r in both.groupBy("name").count().collect()} == {
        jobs.SNAPSHOT_NAME: first, "Desk: 2/3": first}
