"""Column expressions and distributed exact quantiles."""

from wardlens.functions.numbers import round_half_up, safe_ratio
from wardlens.functions.parse import parse_decimal_money, parse_int_strict, parse_truncated_int
from wardlens.functions.quantiles import exact_median, index_quartiles, interpolated_percentiles, order_statistics
from wardlens.functions.text import is_missing_text, null_tokens, normalize_age_group, normalize_gender, utrim

__all__ = [
    "exact_median",
    "index_quartiles",
    "interpolated_percentiles",
    "is_missing_text",
    "normalize_age_group",
    "normalize_gender",
    "null_tokens",
    "order_statistics",
    "parse_decimal_money",
    "parse_int_strict",
    "parse_truncated_int",
    "round_half_up",
    "safe_ratio",
    "utrim",
]
