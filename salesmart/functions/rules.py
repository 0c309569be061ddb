"""Typing rules for sale record text.

Raw values arrive as text in several spellings. The rules below turn them
into typed values with built-in Spark expressions only (no Python UDF), so
they stay inside whole-stage code generation and behave the same whether or
not ANSI mode is on: every cast is a ``try_cast``.

* integer rule: surrounding blanks ignored, a fractional part dropped toward
  zero (``'3.7'`` gives 3); anything else, including overflow, is NULL.
* decimal rule: surrounding blanks ignored, optional sign, digits and an
  optional fraction, rounded half up to two places; otherwise NULL
  (``'$12.50'`` and ``'N/A'`` are NULL).
* date rule: exactly month/day/four-digit year with one or two digits for
  month and day, and a real calendar date; otherwise NULL (ISO text,
  ``'2/30/2021'`` and trailing text are NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY

_INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Multiplier that makes a shard-local id global: shard * stride + local id.
DEFAULT_STRIDE = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_rule(c) -> Column:
    """Text to int by the integer rule; NULL when unreadable."""
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, _INT_TEXT, 1)
    return F.when(text.rlike(_INT_TEXT), whole.try_cast("int"))


def decimal_rule(c, dtype=MONEY) -> Column:
    """Text to decimal(18,2) (or ``dtype``) by the decimal rule."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(dtype))


def date_rule(c) -> Column:
    """Month/day/year text to date by the date rule."""
    text = _col(c)
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "M/d/yyyy"))


def source_key(shard, local_id, stride: int = DEFAULT_STRIDE) -> Column:
    """Global id of a shard-local id: ``shard * stride + id`` in 64-bit arithmetic.

    ``local_id`` is a column that is already an integer; NULL stays NULL.
    """
    return _col(shard).cast("long") * F.lit(stride).cast("long") + _col(local_id).cast("long")


def non_blank(c) -> Column:
    """True when the text is neither NULL nor exactly ''. Blanks are not trimmed."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def is_present(c) -> Column:
    """True when the text is non-NULL and not empty after trimming blanks."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) != F.lit(""))


def blank_key(c) -> Column:
    """Comparison key that treats NULL and '' as equal."""
    return F.coalesce(_col(c), F.lit(""))


def month_start(d) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
