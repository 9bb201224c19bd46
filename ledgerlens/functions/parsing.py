"""Typing of the text columns of an invoice-line export.

All parsing uses Spark's ``try_`` built-ins, so bad text becomes NULL instead
of failing the job under ANSI mode, and everything stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal types for typed amounts, wide enough that no amount a shop
# could export is rounded or lost: a bulk quantity in the billions is still
# told apart as too large, and a price far below a penny stays positive.  The
# product is exact in DECIMAL(33,10), and so are sums of it.
QUANTITY_TYPE = "decimal(16,4)"
PRICE_TYPE = "decimal(16,6)"

# Accepted invoice-time formats, tried in this order.  The last one is an
# ISO-8601 date or date-time; a bare date means midnight.
DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "iso")

# Text shaped like an ISO-8601 date, optionally with a time of day, and that
# with a zone: ``Z`` or an offset such as ``+01:00``.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$")


def parse_amount(text: Column, data_type: str) -> Column:
    """Text read as a decimal number after trimming spaces, else NULL.

    ``n/a``, ``1,25``, ``£2.50`` and the empty string give NULL.
    """
    return F.trim(text).try_cast(data_type)


# A separator every text of the pattern contains.  Texts without it are
# skipped before the formatter runs: a failed parse costs an exception, and
# most texts match exactly one pattern.
_PATTERN_MARKS = {"M/d/yyyy H:mm": "/", "yyyy-MM-dd HH:mm:ss": "-"}


def _format_attempts(text: Column) -> list[Column]:
    by_pattern = [F.when(text.contains(_PATTERN_MARKS[f]), F.try_to_timestamp(text, F.lit(f)))
                  for f in DATE_FORMATS[:-1]]
    iso = F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text))
    return by_pattern + [iso]


def parse_invoice_time(text: Column) -> Column:
    """First successful parse among :data:`DATE_FORMATS`, in the session zone.

    Years need four digits, so ``3/7/24 9:05`` is NULL, as are ``dd.MM.yyyy``
    texts, ``unknown`` and the empty string.
    """
    return F.coalesce(*_format_attempts(text))


def matched_date_format(text: Column) -> Column:
    """Name of the first format in :data:`DATE_FORMATS` that parses ``text``."""
    attempts = _format_attempts(text)
    expr = F.when(attempts[0].isNotNull(), F.lit(DATE_FORMATS[0]))
    for name, attempt in zip(DATE_FORMATS[1:], attempts[1:]):
        expr = expr.when(attempt.isNotNull(), F.lit(name))
    return expr
