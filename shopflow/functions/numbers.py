"""Strict parsing of numbers held as text, and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus, digits, then optionally a point and more digits; nothing else.
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Precision used while parsing: twelve integer and six fractional digits, so the product of
# two parsed values (decimal(37,12)) is exact.
PARSE_PRECISION = 18
PARSE_SCALE = 6


def parse_decimal_text(c: Column | str, precision: int = PARSE_PRECISION, scale: int = PARSE_SCALE) -> Column:
    """Text with outer spaces removed, read as a decimal when it is a plain decimal number.

    Empty text, ``n/a``, a decimal comma or an exponent give NULL, as does a value too large
    for ``decimal(precision, scale)``.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.try_cast(f"decimal({precision},{scale})"))


def parse_int_truncated(c: Column | str) -> Column:
    """Trimmed text read as a plain decimal number and truncated toward zero to an int.

    ``'1.9'`` gives 1, ``'-1.9'`` gives -1, ``'85123A'`` gives NULL.
    """
    trimmed = F.trim(F.col(c) if isinstance(c, str) else c)
    whole = F.regexp_extract(trimmed, r"^(-?[0-9]+)", 1)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast("int"))


def parse_whole_half_up(c: Column | str) -> Column:
    """Trimmed decimal text rounded half away from zero to a long, exact for any number of decimals."""
    trimmed = F.trim(F.col(c) if isinstance(c, str) else c)
    whole = F.regexp_extract(trimmed, r"^-?([0-9]+)", 1).try_cast("decimal(38,0)")
    size = whole + F.when(trimmed.rlike(r"^-?[0-9]+\.[5-9]"), 1).otherwise(0)
    signed = F.when(F.startswith(trimmed, F.lit("-")), -size).otherwise(size)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), signed.try_cast("bigint"))


def parsed_product(a: Column | str, b: Column | str) -> Column:
    """The product of two decimal texts rounded half away from zero to cents.

    Exact as long as both texts have up to 38 digits together, leading zeros aside; beyond that, factors are read with
    18 decimals. NULL if either is no plain decimal number or the product exceeds 36 integer digits.
    """
    texts = [F.trim(F.col(x) if isinstance(x, str) else x) for x in (a, b)]
    usual = [t.try_cast(f"decimal({PARSE_PRECISION},{PARSE_SCALE})") for t in texts]
    short, plain = (F.coalesce(texts[0].rlike(p) & texts[1].rlike(p), F.lit(False)) for p in (_SHORT_DECIMAL_PATTERN, DECIMAL_TEXT_PATTERN))
    return F.when(short, F.round(usual[0] * usual[1], 2).cast("decimal(38,2)")).when(plain, _product_by_digits(*texts))


# Numbers that fit decimal(18,6), so that the product of two of them is exact.
_SHORT_DECIMAL_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,6})?\z"


def _product_by_digits(a: Column, b: Column) -> Column:
    """The product of two plain decimal texts: both are multiplied as whole numbers, and the text of the result with its
    exponent is rounded once, as it is read."""
    whole = F.try_multiply(*[F.replace(x, F.lit("."), F.lit("")).try_cast("decimal(38,0)") for x in (a, b)])
    decimals = F.length(F.regexp_extract(a, r"\.(.*)", 1)) + F.length(F.regexp_extract(b, r"\.(.*)", 1))
    rough = F.try_multiply(a.try_cast("decimal(38,18)"), b.try_cast("decimal(38,18)"))
    return F.coalesce(F.concat(whole.cast("string"), F.lit("E-"), decimals), rough.cast("string")).try_cast("decimal(38,2)")
