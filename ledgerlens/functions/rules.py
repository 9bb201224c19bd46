"""Ordered customer-segment rules.

A rule holds when every bound it sets holds; the first rule that holds gives
the customer's label.  Bounds are strict except ``frequency_at_most``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentRule:
    label: str
    recency_below: int | None = None
    recency_above: int | None = None
    monetary_above: float | None = None
    frequency_above: int | None = None
    frequency_at_most: int | None = None

    def condition(self, recency: Column, frequency: Column, monetary: Column) -> Column:
        """The rule as a boolean column; a rule without bounds is always true."""
        parts = []
        if self.recency_below is not None:
            parts.append(recency < F.lit(self.recency_below))
        if self.recency_above is not None:
            parts.append(recency > F.lit(self.recency_above))
        if self.monetary_above is not None:
            parts.append(monetary > F.lit(self.monetary_above))
        if self.frequency_above is not None:
            parts.append(frequency > F.lit(self.frequency_above))
        if self.frequency_at_most is not None:
            parts.append(frequency <= F.lit(self.frequency_at_most))
        cond = F.lit(True)
        for part in parts:
            cond = cond & part
        return cond


# The shop's standard five rules, in evaluation order: label, then bounds.
DEFAULT_RULES = (
    SegmentRule("Champion", recency_below=30, monetary_above=500),
    SegmentRule("Loyal Customer", recency_below=60, frequency_above=8),
    SegmentRule("At-Risk Customer", recency_above=120, monetary_above=200),
    SegmentRule("New / One-Time", frequency_at_most=2),
    SegmentRule("Regular Customer"),
)

SEGMENT_LABELS = tuple(rule.label for rule in DEFAULT_RULES)


def segment_expression(rules=DEFAULT_RULES, recency: str = "recency",
                       frequency: str = "frequency", monetary: str = "monetary") -> Column:
    """CASE WHEN over ``rules`` in order; NULL when no rule holds."""
    r, f, m = F.col(recency), F.col(frequency), F.col(monetary)
    expr = None
    for rule in rules:
        cond = rule.condition(r, f, m)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr if expr is not None else F.lit(None).cast("string")
