"""Reusable DataFrame operators."""

from ratebook.operators.constraints import (any_null, length_violations, null_counts,
                                            reference_flags, repeated_keys)
from ratebook.operators.heavy_hitters import frequent_values
from ratebook.operators.join_size import Candidate, join_sizes
from ratebook.operators.nearest import nearest_dates
from ratebook.operators.ordering import mark_first, nulls_last_key, with_row_id

__all__ = [
    "Candidate", "any_null", "frequent_values", "join_sizes", "length_violations",
    "mark_first", "nearest_dates", "null_counts", "nulls_last_key", "reference_flags",
    "repeated_keys", "with_row_id",
]
