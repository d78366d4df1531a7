"""Reports whose columns stand in another order or are spelt in another case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curveworks.operators.history import fingerprint_of, history_columns, trim_incomplete_tail, with_incomplete
from curveworks.functions.text import md5_of_names
from curveworks.spec import DEFAULT_SPEC, CurveSpec

WHITE_SPACE = " \t\n\r\f\v"


def plain_name(name: Column) -> Column:
    """A column name without outer white space and in lower case."""
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))


def coalesce_cells(header: Column, cells: Column, belongs) -> Column:
    """Of the columns whose name ``belongs``, a row's first cell that is neither
    null nor empty, in the header's order; null if there is none."""
    pairs = F.arrays_zip(header.alias("name"), cells.alias("cell"))
    held = F.filter(pairs, lambda p: belongs(p["name"]) & p["cell"].isNotNull() & (p["cell"] != ""))
    return F.get(held, 0)["cell"]


def coalesce_by_name(header: Column, cells: Column, name: str) -> Column:
    """:func:`coalesce_cells` over the columns named ``name``, but for case and outer white space."""
    wanted = name.strip(WHITE_SPACE).lower()
    return coalesce_cells(header, cells, lambda n: plain_name(n) == wanted)


def coalesce_by_pattern(header: Column, cells: Column, pattern: str) -> Column:
    """:func:`coalesce_cells` over the columns whose name matches a regular expression."""
    return coalesce_cells(header, cells, lambda n: n.rlike(pattern))


def lacking_columns(header: Column, template) -> Column:
    """The template's columns that no column of the header belongs to."""
    names = F.transform(header, plain_name)
    return F.filter(F.array(*[F.lit(h) for h in template]), lambda h: ~F.array_contains(names, plain_name(h)))


def still_rejected(headers: DataFrame, template) -> DataFrame:
    """Reports that fail the template gate and can't be realigned, with the
    template columns they lack: ``report_id``, ``header``, ``lacking``."""
    rejected = headers.where(md5_of_names(F.col("header")) != F.lit(fingerprint_of(template)))
    return rejected.select("report_id", "header", lacking_columns(F.coalesce("header", F.array().cast("array<string>")), template)
                           .alias("lacking")).where(F.size("lacking") > 0)


def realigned_reports(scan: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of reports that fail the template gate only by the order or spelling
    of their columns, trimmed and typed as the combined history has them.

    Nothing is guessed: a report in which some template column has no column
    gives no rows, and columns that belong to none are dropped.
    """
    rejected = scan.where((md5_of_names(F.col("header")) != F.lit(fingerprint_of(template)))
                          & (F.size(lacking_columns(F.col("header"), template)) == 0))
    cells = F.array(*[coalesce_by_name(F.col("header"), F.col("cells"), h) for h in template])
    aligned = rejected.select("report_id", "pos", F.array(*[F.lit(h) for h in template]).alias("header"), cells.alias("cells"))
    kept = trim_incomplete_tail(with_incomplete(aligned, spec.checked_prices))
    return kept.select("report_id", "pos", *history_columns(template, spec))
