"""Dates, update stamps and contract months as native Column expressions.

The rules reproduce the published report format exactly, quirks included:
collected dates are padded but never validated, an update stamp with a bad
time turns into the sentinels ``_`` and ``-``, and contract months always
get the century ``20``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations and their two-digit numbers.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# H:M:S as a 24-hour clock reads it: hour 0-23, minute 0-59, second 0-59,
# each one or two digits.
CLOCK_PATTERN = r"^(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)$"


def _month_map() -> Column:
    pairs = []
    for i, abbr in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(abbr), F.lit(f"{i:02d}")]
    return F.create_map(*pairs)


def month_number(abbr: Column) -> Column:
    """'Jan'..'Dec' to '01'..'12', case-sensitively; anything else is null."""
    return F.try_element_at(_month_map(), abbr)


def _pad(part: Column, width: int) -> Column:
    # lpad would cut longer text; longer parts stay whole.
    return F.lpad(part, F.greatest(F.length(part), F.lit(width)), "0")


def _date_parts(raw: Column) -> Column:
    return F.when(F.instr(raw, "/") > 0, F.split(raw, "/", -1)).otherwise(F.split(raw, "-", -1))


def _standardized(raw: Column, parts: Column) -> Column:
    has_slash = F.instr(raw, "/") > 0
    year = F.when(has_slash, F.get(parts, 2)).otherwise(F.get(parts, 0))
    month = F.when(has_slash, F.get(parts, 0)).otherwise(F.get(parts, 1))
    day = F.when(has_slash, F.get(parts, 1)).otherwise(F.get(parts, 2))
    out = F.concat(_pad(year, 4), F.lit("-"), _pad(month, 2), F.lit("-"), _pad(day, 2))
    return F.when(raw.isNull() | (raw == "") | (F.size(parts) != 3), F.lit(None).cast("string")).otherwise(out)


def standardize_date(raw: Column) -> Column:
    """M/D/Y (when the text holds '/') or Y-M-D text to zero-padded
    YYYY-MM-DD text. Nothing is validated or trimmed; anything but exactly
    three parts, and null or empty input, gives null."""
    return _standardized(raw, _date_parts(raw))


def with_standardized_date(df, column: str, out: str):
    """``df`` plus ``out``, the :func:`standardize_date` form of ``column``,
    splitting the date once per row into a helper column."""
    staged = df.withColumn("_date_parts", _date_parts(F.col(column)))
    return staged.withColumn(out, _standardized(F.col(column), F.col("_date_parts"))).drop("_date_parts")


def _updated_fields(updated: Column, tokens: Column, valid: Column) -> dict[str, Column]:
    """The four parsed fields of a stamp, given its tokens and whether it
    holds a valid clock time and at least three tokens."""
    n = F.size(tokens)
    t0 = F.get(tokens, 0)
    hour = F.substring_index(t0, ":", 1).try_cast("int")
    minute = F.get(F.split(t0, ":", -1), 1).try_cast("int")
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    time_12 = F.concat(
        F.lpad(hour12.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"), F.lit(" "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )
    date = F.concat(
        F.get(tokens, n - 1), F.lit("-"),
        F.coalesce(month_number(F.get(tokens, n - 2)), F.lit("None")), F.lit("-"),
        F.get(tokens, n - 3),
    )
    null = F.lit(None).cast("string")

    def pick(good: Column, bad: str) -> Column:
        return F.when(updated.isNull(), null).when(valid, good).otherwise(F.lit(bad))

    return {"date": pick(date, "_"), "time_24": pick(t0, "-"), "time_12": pick(time_12, "-"),
            "zone": pick(F.get(tokens, 1), "-")}


def _stamp_tokens(updated: Column) -> Column:
    return F.split(updated, " ", -1)


def _stamp_valid(tokens: Column) -> Column:
    return (F.size(tokens) >= 3) & F.get(tokens, 0).rlike(CLOCK_PATTERN)


def parse_updated(updated: Column) -> Column:
    """Split a last-updated stamp like ``16:05:09 CT 03 Apr 2024`` into a
    struct of ``date``, ``time_24``, ``time_12`` and ``zone``.

    The stamp is split at single spaces. With a valid clock time first and at
    least three tokens: date is ``{t[-1]}-{month_number(t[-2])}-{t[-3]}``
    ('None' for an unknown month, the day left unpadded), time_24 the first
    token, time_12 that time as ``hh:mm AM/PM``, zone the second token, kept
    as a label. Otherwise the fields are ``_``, ``-``, ``-``, ``-``. A null
    stamp gives null fields.
    """
    tokens = _stamp_tokens(updated)
    fields = _updated_fields(updated, tokens, _stamp_valid(tokens))
    return F.struct(*[c.alias(k) for k, c in fields.items()])


def with_updated_fields(df, column: str, names: dict[str, str]):
    """``df`` plus the parsed fields of its stamp column ``column``, named by
    ``names`` (field -> output column; fields are date, time_24, time_12,
    zone).

    Same rule as :func:`parse_updated`, but the stamp is split and checked
    once per row into helper columns, which Spark keeps as their own
    projection because they are used many times; the nested form would
    repeat the split for every field.
    """
    staged = (df.withColumn("_stamp_tok", _stamp_tokens(F.col(column)))
              .withColumn("_stamp_ok", _stamp_valid(F.col("_stamp_tok"))))
    fields = _updated_fields(F.col(column), F.col("_stamp_tok"), F.col("_stamp_ok"))
    return staged.withColumns({out: fields[f] for f, out in names.items()}).drop("_stamp_tok", "_stamp_ok")


def contract_month_rank(label: Column) -> Column:
    """A contract-month label to the integer ``20YYMM``.

    Labels holding '-' split at '-', others at ' ', into exactly two parts.
    If the first part is all digits it is the year and the second the month,
    otherwise the reverse; the year is the last two characters of its part
    and the century is always 20 (``Dec-99`` is 209912, ``1-Feb`` 20102).
    The month is title-cased before lookup. Anything else gives null.
    """
    parts = F.when(F.instr(label, "-") > 0, F.split(label, "-", -1)).otherwise(F.split(label, " ", -1))
    p1, p2 = F.get(parts, 0), F.get(parts, 1)
    year_first = p1.rlike(r"^[0-9]+$")
    year = F.when(year_first, F.right(p1, F.lit(2))).otherwise(F.right(p2, F.lit(2)))
    month = F.when(year_first, p2).otherwise(p1)
    mm = month_number(F.initcap(month))
    rank = F.concat(F.lit("20"), year, mm)
    return F.when(F.size(parts) == 2, rank.try_cast("int"))
