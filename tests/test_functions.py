"""Scalar functions against hand-worked cases."""

from pyspark.sql import functions as F

from curveworks.functions import (
    contract_month_rank,
    md5_of_names,
    month_number,
    normalize_name,
    parse_updated,
    snake_name,
    split_csv_line,
    standardize_date,
    title_words,
    to_price,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_standardize_date(spark):
    got = one_col(spark, ["4/12/2020", "2020-4-12", "4/12/20", "13/45/2020", "20200412", "", None, "1/2/3/4",
                          " 4/12/2020"], standardize_date)
    # White space is kept, so a padded month keeps its leading space.
    assert got == ["2020-04-12", "2020-04-12", "0020-04-12", "2020-13-45", None, None, None, None, "2020- 4-12"]


def test_parse_updated(spark):
    rows = one_col(spark, ["16:05:09 CT 03 Apr 2020", "00:05:09 CT 3 Apr 2020", "16:05:09 CT 03 APR 2020", "-",
                           "16:05:09 CT", "25:00:00 CT 03 Apr 2020", None, "7:5:9 ET 1 Dec 2024",
                           "12:30:00 CT 03 Apr 2020"], parse_updated)
    as_tuples = [None if r is None else (r["date"], r["time_24"], r["time_12"], r["zone"]) for r in rows]
    assert as_tuples[0] == ("2020-04-03", "16:05:09", "04:05 PM", "CT")
    assert as_tuples[1] == ("2020-04-3", "00:05:09", "12:05 AM", "CT")
    assert as_tuples[2][0] == "2020-None-03"
    assert as_tuples[3] == ("_", "-", "-", "-")
    assert as_tuples[4] == ("_", "-", "-", "-")
    assert as_tuples[5] == ("_", "-", "-", "-")
    assert as_tuples[6] == (None, None, None, None)
    assert as_tuples[7] == ("2024-12-1", "7:5:9", "07:05 AM", "ET")
    assert as_tuples[8][2] == "12:30 PM"


def test_month_number_is_case_sensitive(spark):
    assert one_col(spark, ["Jan", "Dec", "APR", "apr", "Sept", None], month_number) == \
        ["01", "12", None, None, None, None]


def test_contract_month_rank(spark):
    labels = ["Feb-31", "31-Feb", "FEB-2031", "2031-FEB", "Jan 2020", "Jan 2030", "Dec-99", "1-Feb",
              "March 2020", "2020-02-01", "MAY 2024", "May-24", "24-May", "MAY-2024", "2024-MAY", None, "JAN"]
    assert one_col(spark, labels, contract_month_rank) == [
        203102, 203102, 203102, 203102, 202001, 203001, 209912, 20102,
        None, None, 202405, 202405, 202405, 202405, 202405, None, None]


def test_to_price(spark):
    texts = ["26.08", "-37.5", "-", "26.08a", "1,234.5", "N/A", "NaN", "inf", "", None, " 3.5 ", ".5", "1e3",
             "+2", "1_000", "1.5d"]
    assert one_col(spark, texts, to_price) == [
        26.08, -37.5, None, None, None, None, None, None, None, None, 3.5, 0.5, 1000.0, 2.0, None, None]


def test_md5_of_names(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b", "a"],), (["a", None],)], "v array<string>")
    got = [r[0] for r in df.select(md5_of_names(F.col("v"))).collect()]
    assert got[0] == "9ded8251c13cdd0ba118d94d7578df79"
    assert got[1] != got[0]
    import hashlib
    assert got[2] == hashlib.md5(b"a~").hexdigest()


def test_names(spark):
    assert one_col(spark, ["Hi / Low Limit", "Prior Settle", "Unnamed: 12_level_0", "Metric ID"], normalize_name) \
        == ["hi_low_limit", "prior_settle", "unnamed:_12_level_0", "metric_id"]
    assert snake_name("USGC-HSFO (/bbl)") == "usgc_hsfo_bbl"
    assert snake_name("Month Rank") == "month_rank"
    assert snake_name("Lookup-Key") == "lookup_key"
    assert title_words("month_rank") == "Month Rank"
    assert title_words("Lookup-Key") == "Lookup-Key"


def test_split_csv_line(spark):
    lines = ['a,,b', '"x,y",z', 'a,', '"he said ""hi""",2', 'Butane West,FEB 2023,"2,464"']
    assert one_col(spark, lines, split_csv_line) == [
        ["a", "", "b"], ["x,y", "z"], ["a", ""], ['he said "hi"', "2"], ["Butane West", "FEB 2023", "2,464"]]


def test_csv_fields_as_the_csv_module_reads_them(spark):
    import csv

    from curveworks.functions.text import split_csv_line, strip_cr

    lines = [",Month,Options", "a,,b,", "", ",", '"x,y",z', '"he said ""no""",1', '"",a', '"' + "long, " * 20_000 + '",b']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[1] for r in sorted(df.select("i", split_csv_line(F.col("line"))).collect())]
    assert got == [next(csv.reader([x]), [""]) or [""] for x in lines]
    ends = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string").select(strip_cr(F.col("line"))).collect()
    assert [r[0] for r in ends] == ["a\r", "a", "a"]
