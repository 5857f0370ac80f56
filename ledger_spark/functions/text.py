"""Column expressions for names, codes and numbers written into workbooks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_spark import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Lower-case, then delete every run of characters outside a-z and 0-9."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "")


def strip(c) -> Column:
    """Remove surrounding white space (any Unicode space, as Python's str.strip)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """NULL for values that are empty once stripped; other values unchanged."""
    c = _col(c)
    return F.when(strip(c) != "", c)


def is_number_text(c) -> Column:
    """True when the stripped text is a plain decimal number."""
    return strip(c).rlike(config.NUMBER_PATTERN)


# A plain number with optional surrounding white space, captured without it.
_PADDED_NUMBER = r"^(?U)\s*(" + config.NUMBER_PATTERN[1:-1] + r")\s*$"


def parse_amount(c, precision: int = 28, scale: int = 6) -> Column:
    """Amount text -> decimal; anything that is not a plain number becomes NULL.

    Most amounts are plain numbers, at most padded with ASCII spaces: trimming
    those and one ASCII-only pattern test settle them. A value that fails the
    test goes through the Unicode-aware pass, which strips any white space
    and checks the number form in one regular-expression extract. Both paths
    give the same number for a value the fast one accepts, since a number
    starts and ends with a character that is not white space.
    """
    x = _col(c)
    trimmed = F.trim(x)
    padded = F.regexp_extract(x, _PADDED_NUMBER, 1)
    text = F.when(trimmed.rlike(config.NUMBER_PATTERN), trimmed).when(padded != "", padded)
    return text.try_cast(f"decimal({precision},{scale})")


def truncate_to_int(c) -> Column:
    """Numeric text truncated toward zero to int; NULL when not numeric or too large."""
    s = strip(c)
    return F.when(s.rlike(config.NUMBER_PATTERN), s).try_cast("double").try_cast("int")


def is_code(c) -> Column:
    """True when the stripped value is an account code."""
    return strip(c).rlike(config.CODE_PATTERN)


def fy_start(fy) -> Column:
    """Start year of a YYYY-YY financial year as int; 0 for 'unknown' or anything else."""
    return F.coalesce(F.regexp_extract(_col(fy), r"^(\d{4})-\d{2}$", 1).try_cast("int"), F.lit(0))
