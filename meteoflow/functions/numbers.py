"""Number Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every long (20 integer digits) with 18 exact fraction digits.
_EXACT = "decimal(38,18)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_number(text: Column | str, scale: int = 0) -> Column:
    """Read text as a number rounded half away from zero to ``scale`` digits; NULL if invalid.

    With ``scale=0`` the result is a long, so '48.8566' gives 49 and '-0.5' gives -1. Text that
    is not a number, such as '-' or '', gives NULL instead of failing the job.
    """
    c = _c(text)
    rounded = F.round(c.try_cast(_EXACT), scale)
    if scale != 0:
        return rounded.try_cast("double")
    # Integer text (the common case) casts straight to a long; only text with a fraction or
    # an exponent takes the exact decimal path, which needs wide decimal arithmetic.
    return F.coalesce(c.try_cast("bigint"), rounded.try_cast("bigint"))


def rounded_long(text: Column | str) -> Column:
    """Text as a number rounded half away from zero to a long; NULL when not a number."""
    return try_number(text, 0)


def try_double(text: Column | str) -> Column:
    """Text as a double with its fraction kept; NULL when not a decimal number.

    A plain cast would also read ``NaN``, ``Infinity`` and Java's suffixes (``1d``).
    """
    c = _c(text)
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))
