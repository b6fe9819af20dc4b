"""Column functions built from Spark SQL built-ins."""

from portflow.functions.dates import (
    is_day_text,
    month_start,
    parse_day,
    parse_day_strict,
    quarter_end,
    quarter_index,
    quarter_label,
    quarter_start,
    year_range,
)
from portflow.functions.numbers import (
    format_count,
    format_fixed,
    is_plain_decimal,
    mercator_x,
    mercator_y,
    numeric_or_zero,
    pct_change,
    plain_decimal,
    ratio,
    round_half_up,
    sqrt_scale,
    zero_if_null,
)
from portflow.functions.text import (
    WHITESPACE,
    classify_codes,
    clean_label,
    conditional_label,
    is_alpha3,
    normalize_key,
    short_name,
    strip_outer,
    super_region,
    title_word,
    truncate_label,
)

__all__ = [
    "WHITESPACE",
    "classify_codes",
    "clean_label",
    "conditional_label",
    "format_count",
    "format_fixed",
    "is_alpha3",
    "is_day_text",
    "is_plain_decimal",
    "mercator_x",
    "mercator_y",
    "month_start",
    "normalize_key",
    "numeric_or_zero",
    "parse_day",
    "parse_day_strict",
    "pct_change",
    "plain_decimal",
    "quarter_end",
    "quarter_index",
    "quarter_label",
    "quarter_start",
    "ratio",
    "round_half_up",
    "short_name",
    "sqrt_scale",
    "strip_outer",
    "super_region",
    "title_word",
    "truncate_label",
    "year_range",
    "zero_if_null",
]
