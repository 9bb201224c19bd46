"""Column expressions shared by the operators: parsing, exact rounding, rules."""

from ledgerlens.functions.parsing import (
    DATE_FORMATS,
    matched_date_format,
    parse_amount,
    parse_invoice_time,
)
from ledgerlens.functions.rounding import ratio_half_up, round_half_up

__all__ = [
    "DATE_FORMATS",
    "matched_date_format",
    "parse_amount",
    "parse_invoice_time",
    "ratio_half_up",
    "round_half_up",
]
