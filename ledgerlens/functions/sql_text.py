"""Building blocks for the DuckDB statements that state what queries return.

The statements are kept beside each query as constants and compared with the
Spark results in the test suite.  DuckDB's ``//`` on decimals goes through
doubles, so exact half-up ratios are spelled out in HUGEINT arithmetic.
"""

from __future__ import annotations


def duck_ratio(numerator: str, denominator: str, places: int) -> str:
    """DuckDB text for ``numerator / denominator`` rounded half-up, as DOUBLE.

    Both operands are exact values with at most eight decimal places.
    """
    a = f"(CAST(({numerator}) AS DECIMAL(38,8)) * 100000000)::HUGEINT"
    b = f"(CAST(({denominator}) AS DECIMAL(38,8)) * 100000000)::HUGEINT"
    scale = 10 ** places
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))))::DOUBLE"
        f" / {scale} END)"
    )
