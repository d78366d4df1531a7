"""The checks of quotes and history against hand-worked cases."""

from datetime import date

from curveworks.operators import checks
from curveworks.operators.changes import curve_changes

HISTORY = ("report_id string, pos int, month string, month_rank int, collected_date string, brent double, "
           "gasoline_rbob double, nyh_ulsd_heating_oil double, usgc_hsfo_bbl double, usgc_ulsd double, wti double")


def history(spark, rows):
    """Rows (report, pos, month rank, date, WTI price); the other prices are missing."""
    return spark.createDataFrame([(r, p, f"m{k}", k, d, None, None, None, None, None, w) for r, p, k, d, w in rows], HISTORY)


def test_stale_quotes(spark):
    rows = [(1, 1, "WTI", "MAY 2024", "16:05:09 CT 03 Apr 2024", "2024-04-08"),   # five days
            (1, 2, "WTI", "MAY 2024", "16:05:09 CT 5 Apr 2024", "2024-04-08"),    # three days
            (1, 3, "WTI", "MAY 2024", "16:05:09 CT 31 Feb 2024", "2024-04-08"),   # no such day
            (1, 4, "WTI", "MAY 2024", "-", "2024-04-08"), (1, 5, "WTI", None, None, None)]
    quotes = spark.createDataFrame(rows, "file_id long, line_no int, metric_id string, month string, updated string, "
                                         "collected_date string")
    assert [(r["line_no"], r["lag_days"]) for r in checks.stale_quotes(quotes).collect()] == [(1, 5)]


def test_history_gaps(spark):
    days = ["2024-04-04", "2024-04-09", "2024-04-04", None, "later"]  # a Thursday and the next Tuesday
    rows = history(spark, [("a 1", i, 202405, d, 1.0) for i, d in enumerate(days)])
    around = (date(2024, 4, 4), date(2024, 4, 9))
    assert sorted(map(tuple, checks.history_gaps(rows).collect())) == [(date(2024, 4, 5), *around), (date(2024, 4, 8), *around)]
    assert [r["gap_date"] for r in checks.history_gaps(rows, (date(2024, 4, 5),)).collect()] == [date(2024, 4, 8)]


def test_curve_shape_checks(spark):
    prices = [None, 1.0, None, 3.0, None, None, 6.0, None]
    rows = history(spark, [("a 1", i, 202405 + i, "2024-04-04", p) for i, p in enumerate(prices)])
    assert [tuple(r) for r in checks.curve_shape_checks(rows).collect()] == [("a 1", 2, "WTI", "m202407", 1.0, 3.0)]


def test_front_month_series_keeps_desks_apart(spark):
    rows = history(spark, [("a 1", 0, 202405, "2024-04-01", None), ("a 1", 1, 202406, "2024-04-01", 1.0),
                           ("a 2", 0, 202406, "2024-04-02", 2.0), ("a 3", 0, 202407, "2024-04-03", 3.0),
                           ("b 2", 0, 202409, "2024-04-02", 9.0)])
    got = {(r["report_id"], r["price"], r["rolled"]) for r in checks.front_month_series(rows).collect()}
    assert got == {("a 1", 1.0, None), ("a 2", 2.0, False), ("a 3", 3.0, True), ("b 2", 9.0, None)}


def test_changes_compare_a_desk_with_itself(spark):
    rows = history(spark, [("a 1", 0, 202405, "2024-04-01", 1.0), ("b 1", 0, 202405, "2024-04-01", 5.0),
                           ("a 2", 0, 202405, "2024-04-02", 2.0), ("b 2", 0, 202405, "2024-04-02", 7.0)])
    got = {(r["report_id"], r["change"]) for r in curve_changes(rows).collect()}
    assert got == {("a 1", None), ("b 1", None), ("a 2", 1.0), ("b 2", 2.0)}
