"""Spark expressions against plain-Python versions of the same rules, on
many generated inputs (one Spark job per generated batch)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curveworks.functions import contract_month_rank, parse_updated, standardize_date, to_price
from curveworks.operators.history import trim_incomplete_tail

def py_standardize(raw):
    if raw is None or raw == "":
        return None
    slash = "/" in raw
    parts = raw.split("/") if slash else raw.split("-")
    if len(parts) != 3:
        return None
    m, d, y = parts if slash else (parts[1], parts[2], parts[0])
    return f"{y.rjust(4, '0')}-{m.rjust(2, '0')}-{d.rjust(2, '0')}"


def py_price(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    return float(text)


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", fn(F.col("v"))).collect())]


ascii_text = st.text(alphabet="0123456789/- :.aAbBeEnNpPrRyYMJFSODcCtTgGvVlLuU+_x\t", max_size=14)
dates = st.one_of(ascii_text, st.builds(lambda a, b, c, s: f"{a}{s}{b}{s}{c}", st.integers(0, 3000),
                                        st.integers(0, 40), st.integers(0, 40), st.sampled_from(["/", "-"])))
prices = st.one_of(ascii_text, st.floats(allow_nan=True, allow_infinity=True).map(repr),
                   st.integers(-10**6, 10**6).map(str), st.sampled_from(["-", "N/A", "1,234.5", " 2.5 ", ".5", "5."]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), dates), min_size=50, max_size=300))
def test_standardize_date_matches_rule(spark, values):
    assert run(spark, values, standardize_date) == [py_standardize(v) for v in values]


BAD = ("_", "-", "-", "-")
STAMPS = {
    "16:05:09 CT 03 Apr 2024": ("2024-04-03", "16:05:09", "04:05 PM", "CT"),
    "00:05:09 ET 3 Apr 2024": ("2024-04-3", "00:05:09", "12:05 AM", "ET"),
    "12:00:00 CT 31 Dec 2023": ("2023-12-31", "12:00:00", "12:00 PM", "CT"),
    "16:05:09 CT 03 APR 2024": ("2024-None-03", "16:05:09", "04:05 PM", "CT"),
    "25:05:09 CT 03 Apr 2024": BAD, "16:60:09 CT 03 Apr 2024": BAD, "16:05:09 CT": BAD, "-": BAD, "": BAD,
    "CT 16:05:09 03 Apr 2024": BAD, None: (None,) * 4,
}
RANKS = {
    "JAN 2030": 203001, "Feb-31": 203102, "31-Feb": 203102, "FEB-2031": 203102, "2031-FEB": 203102, "Dec-99": 209912,
    "1-Feb": 20102, "may 24": 202405, "March 2024": None, "2024": None, "Feb-20-24": None, "Feb  2024": None, "": None,
    None: None,
}


def test_parse_updated_cases(spark):
    got = run(spark, list(STAMPS), parse_updated)
    assert [(None,) * 4 if r is None else tuple(r) for r in got] == list(STAMPS.values())


def test_contract_month_rank_cases(spark):
    assert run(spark, list(RANKS), contract_month_rank) == list(RANKS.values())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), prices), min_size=50, max_size=300))
def test_to_price_matches_rule(spark, values):
    assert run(spark, values, to_price) == [py_price(v) for v in values]


def py_trim(flags, exact):
    n = len(flags)
    complete = [i for i, f in enumerate(flags) if f == 0]
    last = complete[-1] if complete else None
    if exact:
        return [] if last is None else list(range(last + 1))
    if last == n - 1:
        return list(range(n))
    return list(range(last)) if last is not None else list(range(n - 1))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=12), min_size=20, max_size=60))
def test_trim_matches_rule(spark, reports):
    rows = [(f"r{k}", pos, f) for k, flags in enumerate(reports) for pos, f in enumerate(flags)]
    df = spark.createDataFrame(rows, "report_id string, pos int, incomplete int")
    for exact in (False, True):
        kept = {}
        for r in trim_incomplete_tail(df, exact=exact).collect():
            kept.setdefault(r["report_id"], []).append(r["pos"])
        for k, flags in enumerate(reports):
            assert sorted(kept.get(f"r{k}", [])) == py_trim(flags, exact)
