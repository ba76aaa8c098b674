"""Column-level helpers shared by all operators."""

from ledgerlake.functions.numeric import (
    exact_sum,
    nan_to_null,
    parse_number,
    percent_of,
    round_half_up,
    trim_space,
)

__all__ = [
    "exact_sum",
    "nan_to_null",
    "parse_number",
    "percent_of",
    "round_half_up",
    "trim_space",
]
