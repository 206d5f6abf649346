"""Column expressions: exact decimals, date parsing and text rules."""

from ratebook.functions.dates import (day_first_violation, month_start, parse_day_first,
                                      parse_iso_date)
from ratebook.functions.decimals import RATE_TYPE, exact_mean, mean_over, reciprocal
from ratebook.functions.text import domain_match_name, over_length, stored_length

__all__ = [
    "RATE_TYPE", "day_first_violation", "domain_match_name", "exact_mean", "mean_over",
    "month_start", "over_length", "parse_day_first", "parse_iso_date", "reciprocal",
    "stored_length",
]
