"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run inside
whole-stage code generation and need no Python worker."""

from shopflow.functions.numbers import parse_decimal_text, parse_int_truncated
from shopflow.functions.text import (
    control_trim,
    leading_chars,
    space_tokens,
    valid_phone,
    VALID_PHONE_SQL_FUNCTION,
)
from shopflow.functions.retail import (
    SOURCE_LABELS,
    flat_discount,
    has_five_digit_run,
    is_five_digits,
    source_label,
    tiered_discount,
)

__all__ = [
    "SOURCE_LABELS",
    "VALID_PHONE_SQL_FUNCTION",
    "control_trim",
    "flat_discount",
    "has_five_digit_run",
    "is_five_digits",
    "leading_chars",
    "parse_decimal_text",
    "parse_int_truncated",
    "source_label",
    "space_tokens",
    "tiered_discount",
    "valid_phone",
]
