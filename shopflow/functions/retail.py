"""Retail business rules: invoice discounts and address source labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address source codes of the national address file and their labels.
SOURCE_LABELS = {
    "OSM": "OpenStreetMap",
    "OD": "OpenData",
    "O+O": "OpenData OSM",
    "CAD": "Cadastre",
    "C+O": "Cadastre OSM",
}


def flat_discount(amount: Column) -> Column:
    """3 for amounts above 15, else 0; NULL amounts get 0."""
    return F.when(amount > 15, F.lit(3)).otherwise(F.lit(0))


def tiered_discount(amount: Column) -> Column:
    """0 below 15, 3 from 15 to 20 inclusive, 5 above 20; NULL stays NULL."""
    return (
        F.when(amount < 15, F.lit(0))
        .when(amount.between(15, 20), F.lit(3))
        .when(amount > 20, F.lit(5))
    )


def source_label(code: Column | str) -> Column:
    """Label of an exact source code; other codes (other case, empty, unknown) give NULL."""
    col = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in SOURCE_LABELS.items():
        expr = F.when(col == key, F.lit(label)) if expr is None else expr.when(col == key, F.lit(label))
    return expr


def is_five_digits(c: Column | str) -> Column:
    """The decimal text of an id is exactly five digits."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").rlike(r"^[0-9]{5}\z")


def has_five_digit_run(c: Column | str) -> Column:
    """The decimal text of an id contains five consecutive digits anywhere."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").rlike(r"[0-9]{5}")
