"""Text expressions: control-character trimming, tokens and the phone-number check."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters U+0000 to U+0020: the ASCII control characters and the space.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

# A French landline or mobile number in national form: 0 and nine digits.
PHONE_PATTERN = r"^0[0-9]{9}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 (spaces, tabs, newlines) from both ends."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def valid_phone(c: Column | str) -> Column:
    """True when the trimmed number is ``0`` and nine ASCII digits; NULL and empty give false."""
    return F.coalesce(control_trim(c).rlike(PHONE_PATTERN), F.lit(False))


# The same check as a SQL function, so SQL users can call ``valid_phone(phone_number)``.
# The body is a SQL expression, so calls run in the JVM like any built-in. The trim set is
# written with \\u escapes: U+0000 to U+0020.
_SQL_CONTROL_AND_SPACE = "".join(f"\\u{code:04x}" for code in range(0x00, 0x21))
VALID_PHONE_SQL_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION valid_phone(phone STRING) RETURNS BOOLEAN "
    f"RETURN coalesce(regexp(trim(BOTH '{_SQL_CONTROL_AND_SPACE}' FROM phone), '^0[0-9]{{9}}\\\\z'), false)"
)


def register_valid_phone(spark) -> None:
    """Register ``valid_phone`` as a temporary SQL function in ``spark``."""
    spark.sql(VALID_PHONE_SQL_FUNCTION)


def leading_chars(c: Column | str, n: int = 2) -> Column:
    """The first ``n`` characters (all of a shorter text); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def space_tokens(c: Column | str) -> Column:
    """Split a line into tokens on every single U+0020 space, after dropping trailing spaces.

    Leading or doubled spaces give empty tokens, an empty line gives one empty token, and a
    line made only of spaces gives no token. Tabs and punctuation stay inside tokens.
    """
    col = _col(c)
    stripped = F.rtrim(col)
    return F.when(
        (F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, " ", -1))


@F.pandas_udf(StringType())
def plain_spelling(names: pd.Series) -> pd.Series:
    """Names without accents, case, spaces and punctuation: canonically decomposed, only letters and digits, lower-cased.

    Spark has no function for Unicode decomposition, so this runs in Python: apply it to distinct names.
    """

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return "".join(c for c in bare.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    return names.map(plain)
