"""Scalar Column functions: dates, update stamps, contract months, prices,
header names and CSV fields."""

from curveworks.functions.dates import (
    MONTH_ABBREVIATIONS,
    contract_month_rank,
    month_number,
    parse_updated,
    standardize_date,
)
from curveworks.functions.prices import GALLONS_PER_BARREL, barrel_to_gallon, to_price
from curveworks.functions.text import (
    blank_to_null,
    cell_by_name,
    md5_of_names,
    normalize_name,
    normalize_name_py,
    snake_name,
    split_csv_line,
    strip_cr,
    title_words,
)

__all__ = [
    "MONTH_ABBREVIATIONS", "GALLONS_PER_BARREL", "barrel_to_gallon", "blank_to_null",
    "cell_by_name", "contract_month_rank", "md5_of_names", "month_number", "normalize_name",
    "normalize_name_py", "parse_updated", "snake_name", "split_csv_line", "standardize_date",
    "strip_cr", "title_words", "to_price",
]
