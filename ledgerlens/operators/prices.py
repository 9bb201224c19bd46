"""When a product's price really changed, told apart from passing offers.

Lines are first reduced to one price per product and day.  Each product's days are then cut
into stretches of steady price by an exact search, with as few cuts as the penalty asks for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each stretch, in squared deviations of the price's logarithm.
PENALTY = 0.1
STRETCHES_DDL = ("StockCode string, valid_from date, valid_to date, days bigint, price double, change_pct double")


def daily_prices(clean: DataFrame) -> DataFrame:
    """The median price of each product on each day (UTC) with lines."""
    return (clean.where("stock_code IS NOT NULL AND invoice_date IS NOT NULL")
            .groupBy(F.col("stock_code").alias("StockCode"), F.to_date("invoice_date").alias("day"))
            .agg(F.median(F.col("unit_price").cast("double")).alias("price")))


def steady_stretches(values: np.ndarray, penalty: float) -> list[int]:
    """First positions of the stretches whose squared deviations from their means, plus
    ``penalty`` for each stretch, sum up to the least total.

    The best cuts up to each position follow from those before it.  A start that is already worse than
    the best total by more than the penalty can never lead to the best cut later, so it is dropped.
    """
    values = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values * values)])
    best, origin = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    starts = np.zeros(1, np.int64)
    for end in range(1, len(values) + 1):
        inner = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(inner, 0.0)
        least = int(total.argmin())
        best[end], origin[end] = total[least] + penalty, starts[least]
        starts = np.append(starts[total <= best[end] + 1e-9], end)
    cuts = [int(origin[-1])]
    while cuts[-1]:
        cuts.append(int(origin[cuts[-1]]))
    return cuts[::-1]


def _stretches(penalty: float):
    def of_product(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        logs = np.log(days["price"].to_numpy())
        first = steady_stretches(logs, penalty)
        last = [*(i - 1 for i in first[1:]), len(logs) - 1]
        price = np.exp([logs[a:b + 1].mean() for a, b in zip(first, last)])
        change = [None, *(100 * (price[1:] / price[:-1] - 1)).tolist()]
        return pa.table({
            "StockCode": days["StockCode"].take(first), "valid_from": days["day"].take(first), "valid_to": days["day"].take(last),
            "days": pa.array([b - a + 1 for a, b in zip(first, last)], pa.int64()), "price": pa.array(price),
            "change_pct": pa.array(change, pa.float64())})
    return of_product


def price_change_points(clean: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The stretches of steady price of each product: first and last day with lines, number of such days,
    geometric mean price, and by how much it differs from the stretch before (NULL in the first).

    A product's days are one group, at most one row for each day that the shop was open.
    """
    return daily_prices(clean).groupBy("StockCode").applyInArrow(_stretches(penalty), STRETCHES_DDL)
