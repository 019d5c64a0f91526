"""Column-to-Column functions: all built from native Spark expressions, so they
stay inside whole-stage code generation and never call into Python."""

from starforge.functions.codes import (
    code_text,
    max_length_ok,
    normalize_code,
    region_suffix,
    upper_key,
    whole_number,
)
from starforge.functions.dates import (
    calendar_parts,
    days_between,
    epoch_days_to_date,
    parse_mdy,
    parse_ymd,
)
from starforge.functions.numbers import (
    apply_to_columns,
    is_missing,
    percent_of_total,
    round_to_decimal,
)

__all__ = [
    "apply_to_columns", "calendar_parts", "code_text", "days_between",
    "epoch_days_to_date", "is_missing", "max_length_ok", "normalize_code", "parse_mdy",
    "parse_ymd", "percent_of_total", "region_suffix", "round_to_decimal", "upper_key",
    "whole_number",
]
