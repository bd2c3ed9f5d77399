"""Column expressions: list splitting, exact means, binning and masking."""

from .measures import (
    STANDARD_MEASURES,
    decade,
    digit_count,
    exact_mean_of_decimal,
    exact_mean_of_int,
    rating_bin,
    standard_measures,
    total_gross,
)
from .text import contains_ignore_case, distinct_tokens, null_tokens, salted_sha256, split_list

__all__ = [
    "STANDARD_MEASURES",
    "contains_ignore_case",
    "decade",
    "digit_count",
    "distinct_tokens",
    "exact_mean_of_decimal",
    "exact_mean_of_int",
    "null_tokens",
    "rating_bin",
    "salted_sha256",
    "split_list",
    "standard_measures",
    "total_gross",
]
