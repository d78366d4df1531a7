"""Column expressions for the text fields of quote snapshots.

Everything here is a plain ``Column -> Column`` function built from Spark's
native expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a comma: a double-quoted field (doubled quotes inside)
# or a run of anything but commas. Nothing is given back once matched, so
# long fields take no more of the stack than short ones.
CSV_FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Cell texts that a snapshot reader treats as "no value".
MISSING_TOKENS = ("N/A", "NA", "NaN", "null")

# A decimal number as the settlement price parser accepts it: optional
# sign, digits with an optional fraction or a leading point, optional
# exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def csv_raw_fields(line: Column) -> Column:
    """The fields of one CSV line as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(field: Column) -> Column:
    """A written CSV field's value: a double-quoted field loses its quotes
    and a doubled quote inside becomes one."""
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its fields, honouring double-quote quoting.

    A quoted field may hold commas; a doubled quote inside it is one quote.
    An empty field is empty text.
    """
    return F.transform(csv_raw_fields(line), csv_unquote)


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def blank_to_null(cell: Column, tokens=MISSING_TOKENS) -> Column:
    """Empty text and the missing-value tokens become null."""
    return F.when((cell == "") | cell.isin(*tokens), F.lit(None).cast("string")).otherwise(cell)


def normalize_name(name: Column) -> Column:
    """Header name as the snapshot reader keys it: lower case, spaces to
    underscores, then '_/_' to a single underscore."""
    return F.replace(F.replace(F.lower(name), F.lit(" "), F.lit("_")), F.lit("_/_"), F.lit("_"))


def normalize_name_py(name: str) -> str:
    """Python twin of :func:`normalize_name`, for names known on the driver."""
    return name.lower().replace(" ", "_").replace("_/_", "_")


def snake_name(header: str) -> str:
    """Output column name for a report header: lower case, every run of
    characters other than letters and digits made '_', ends trimmed.

    ``'USGC-HSFO (/bbl)'`` gives ``usgc_hsfo_bbl``; ``'Month Rank'`` gives
    ``month_rank``.
    """
    out, pending = [], False
    for ch in header.lower():
        if ch.isascii() and ch.isalnum():
            if pending and out:
                out.append("_")
            out.append(ch)
            pending = False
        else:
            pending = True
    return "".join(out)


def title_words(name: str) -> str:
    """Python's ``str.title`` after mapping '_' to space: a letter after a
    non-letter, or at the start, is upper-cased, every other letter is
    lower-cased. ``month_rank`` gives ``Month Rank``."""
    return name.replace("_", " ").title()


def md5_of_names(names: Column) -> Column:
    """Lower-case hex MD5 of the names joined by '~' (a null name counts as
    empty text). Sensitive to order and case, blind to types."""
    return F.md5(F.array_join(F.transform(names, lambda n: F.coalesce(n, F.lit(""))), "~"))


def cell_by_name(header: Column, cells: Column, name: str | Column) -> Column:
    """The cell under the first header equal to ``name``; null when the
    header lacks it or the row is too short."""
    idx = F.array_position(header, name if isinstance(name, Column) else F.lit(name))
    return F.when(idx > 0, F.get(cells, (idx - 1).cast("int")))
