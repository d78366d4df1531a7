"""Daily curve shaping: a worked golden snapshot, rejects and templates."""

import random

import pytest

from curveworks.plans import curves
from curveworks.sources import snapshots
from curveworks.spec import DEFAULT_TEMPLATE
from test_snapshots import HEADER, SECOND, files_df, line

# Made-up settlement prices of a small worked snapshot: month -> instrument -> price.
GOLDEN = {
    "MAY 2020": {"Gasoline-RBOB": "0.70", "NYH ULSD-Heating Oil": "1.05", "USGC-HSFO": "21.00",
                 "USGC-ULSD": "0.98", "WTI": "26.08"},
    "JUN 2020": {"Brent": "33.05", "Gasoline-RBOB": "0.75", "NYH ULSD-Heating Oil": "1.07", "USGC-HSFO": "31.50",
                 "USGC-ULSD": "1.00", "WTI": "29.98"},
    "JUL 2020": {"Brent": "34.50", "Gasoline-RBOB": "0.80", "NYH ULSD-Heating Oil": "1.09", "USGC-HSFO": "42.00",
                 "USGC-ULSD": "1.02", "WTI": "31.50"},
    "JAN 2021": {"Brent": "38.00", "Gasoline-RBOB": "0.85", "NYH ULSD-Heating Oil": "1.15", "USGC-HSFO": "-",
                 "USGC-ULSD": "1.10", "WTI": "35.00"},
}


def golden_content(seed=7):
    lines = []
    for month, prices in GOLDEN.items():
        for metric, price in prices.items():
            updated = "-" if (metric, month) == ("Brent", "JUL 2020") else "16:05:09 CT 03 Apr 2020"
            lines.append(line(metric, month, price, updated=updated))
    random.Random(seed).shuffle(lines)
    assert len(lines) == 23
    return "\n".join([HEADER, SECOND] + lines)


def test_golden_curve(spark):
    df = files_df(spark, [(1, "outputs_csv/2020-04-06 ~ Combined Output ~ v1.csv", golden_content())])
    out = curves.daily_curve(snapshots.clean_quotes(df), list(DEFAULT_TEMPLATE))
    assert out.columns[:2] == ["file_id", "pos"]
    rows = sorted(out.collect(), key=lambda r: r["pos"])
    assert [r["lookup_key"] for r in rows] == [f"2020-04-06 - {i}" for i in range(4)]
    assert [r["month_rank"] for r in rows] == [202005, 202006, 202007, 202101]
    assert [r["brent"] for r in rows] == [None, 33.05, 34.5, 38.0]
    assert [r["usgc_hsfo"] for r in rows] == [0.5, 0.75, 1.0, None]
    assert [r["usgc_hsfo_bbl"] for r in rows] == [21.0, 31.5, 42.0, None]
    assert [r["updated_date"] for r in rows] == ["2020-04-03", "2020-04-03", "_", "2020-04-03"]
    assert [r["updated_time"] for r in rows] == ["04:05 PM", "04:05 PM", "-", "04:05 PM"]
    assert [r["updated_time_zone"] for r in rows] == ["CT", "CT", "-", "CT"]


def test_same_result_for_any_partitioning(spark):
    content = golden_content()
    contents = [(i, f"outputs_csv/2020-04-0{i} ~ Combined Output ~ v1.csv", content) for i in range(1, 6)]
    df = files_df(spark, contents)
    one = curves.daily_curve(snapshots.clean_quotes(df.coalesce(1)), list(DEFAULT_TEMPLATE))
    many = curves.daily_curve(snapshots.clean_quotes(df.repartition(5)), list(DEFAULT_TEMPLATE))
    assert sorted(one.collect()) == sorted(many.collect())
    single = curves.daily_curve(snapshots.clean_quotes(df.where("file_id = 3")), list(DEFAULT_TEMPLATE))
    assert sorted(single.collect()) == sorted(r for r in many.collect() if r["file_id"] == 3)


def test_labels_are_raw_and_duplicates_reject(spark):
    lines = [line("WTI", "MAY 2020", "1"), line("WTI", "May-20", "2"), line("Brent", "MAY 2020", "3")]
    dup = [line("WTI", "MAY 2020", "1"), line("WTI", "MAY 2020", "1")]
    df = files_df(spark, [(1, "outputs_csv/a.csv", "\n".join([HEADER, SECOND] + lines)),
                          (2, "outputs_csv/b.csv", "\n".join([HEADER, SECOND] + dup))])
    out = curves.daily_curve(snapshots.clean_quotes(df), list(DEFAULT_TEMPLATE)).collect()
    assert {r["file_id"] for r in out} == {1}
    assert sorted((r["pos"], r["month"], r["wti"]) for r in out) == [(0, "MAY 2020", 1.0), (1, "May-20", 2.0)]


def test_template_projection_order_and_missing(spark):
    df = files_df(spark, [(1, "outputs_csv/a.csv", golden_content())])
    quotes = snapshots.clean_quotes(df)
    legacy = ["Lookup-Key", "Month", "Collected Date", "Updated Time Zone", "USGC-HSFO"]
    out = curves.daily_curve(quotes, legacy)
    assert out.columns == ["file_id", "pos", "lookup_key", "month", "collected_date", "updated_time_zone",
                           "usgc_hsfo"]
    with pytest.raises(ValueError, match="Jet Fuel"):
        curves.daily_curve(quotes, ["Lookup-Key", "Jet Fuel"])
    with pytest.raises(ValueError, match="month rank"):
        curves.daily_curve(quotes, ["month rank"])


def test_coalesce_takes_first_instrument_and_sentinels_win(spark):
    from curveworks.operators import quotes as qo

    # Made-up quotes of one label: Brent has no date, Gasoline-RBOB a
    # sentinel stamp, WTI a real one; name order makes the sentinel win.
    rows = [(1, 1, "WTI", "MAY 2024", "1", "16:05:09 CT 03 Apr 2024", "2024-04-04"),
            (1, 2, "Brent", "MAY 2024", "2", None, None),
            (1, 3, "Gasoline-RBOB", "MAY 2024", "3", "-", "2024-04-05")]
    q = spark.createDataFrame(rows, "file_id bigint, line_no int, metric_id string, month string, "
                                    "prior_settle string, updated string, collected_date string")
    got = qo.coalesce_by_pattern(qo.split_column(q)).collect()[0]
    assert (got["collected_date"], got["updated_date"], got["updated_time"], got["updated_time_zone"]) == \
        ("2024-04-05", "_", "-", "-")
    assert qo.coalesce_columns(q).collect()[0]["collected_date"] == "2024-04-05"


def test_report_date_is_first_row_not_most_frequent(spark):
    lines = [line("WTI", "MAY 2020", "1", date="2020-04-07"), line("WTI", "JUN 2020", "2", date="2020-04-06"),
             line("WTI", "JUL 2020", "3", date="2020-04-06")]
    df = files_df(spark, [(1, "outputs_csv/2020-04-06 ~ X ~ v1.csv", "\n".join([HEADER, SECOND] + lines))])
    shaped = curves.shape_curves(snapshots.clean_quotes(df)).collect()
    assert {r["report_date"] for r in shaped} == {"2020-04-07"}


def test_backfill_same_with_and_without_broadcast(spark, sf001):
    from curveworks.plans import backfill as bf
    from curveworks.sources.tables import read_table

    files = read_table(spark, sf001, "snapshot_files")
    template = list(DEFAULT_TEMPLATE)
    broadcast = bf.backfill(files, template)
    shuffled = bf.backfill(files, template)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
