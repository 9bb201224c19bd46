"""How often each customer will still buy, and what they will spend.

The invoices of a coming period are counts, so they follow a Poisson model whose rate depends on how
the customer bought before.  The rate is taken per recent invoice, so that an account with a large
part of all invoices is one customer among others.  The model is fitted by likelihood on the period that
ends at the moment it estimates from, so nothing later is known to it.  Each invoice is expected to be worth the
customer's average one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.churn import aged_snapshots

HORIZON_DAYS = 180


def _estimated(rows: DataFrame, past: DataFrame) -> DataFrame:
    """``rows`` with p_active and expected_invoices, learned from what the customers of ``past`` did next."""
    customers, invoices = past.agg(F.count("*"), F.coalesce(F.sum("later_invoices"), F.lit(0))).first()
    if not invoices:
        # Nothing to learn from: the last horizon repeats.  Nobody came back: nobody is expected to.
        known = F.lit(customers > 0)
        return rows.select("*", F.when(known, 0.0).otherwise(0.5).alias("p_active"),
                           F.when(known, 0.0).otherwise(F.col("recent").cast("double")).alias("expected_invoices"))
    # Half an invoice more, as customers without a recent one come back too.
    usual = F.col("recent") + 0.5
    past = past.select("inputs", usual.alias("usual"), (F.col("later_invoices") / usual).alias("change"), (~F.col("churned")).cast("double").alias("came"))
    rate = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="inputs", labelCol="change", weightCol="usual",
                                       regParam=0.001, predictionCol="expected_change").fit(past)
    active = LogisticRegression(featuresCol="inputs", labelCol="came", regParam=0.002, rawPredictionCol="raw",
                                predictionCol="guess", probabilityCol="chances").fit(past)
    return (active.transform(rate.transform(rows)).withColumn("p_active", vector_to_array("chances")[1])
            .withColumn("expected_invoices", F.col("expected_change") * usual))


def customer_lifetime_value(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected invoices and spend of each customer over the next ``horizon`` days, at two moments.

    The present is the reference time of the data; the test lies one horizon before it and has what really
    came (``actual_*``, NULL in the present).  A customer who stays away for a whole horizon counts
    as gone for good: p_active is the probability that they do not.
    """
    every = aged_snapshots(clean, horizon)
    # Each moment learns from the customers of one horizon before it, whose next purchases it knows.
    parts = [_estimated(every.where(F.col("age") == age), every.where(F.col("age") == age + 1))
             .select("CustomerID", "as_of_date", "frequency", "monetary", "p_active", "expected_invoices",
                     (F.col("expected_invoices") * F.col("monetary") / F.col("frequency")).alias("expected_GBP"),
                     F.when(F.col("age") > 0, F.col("later_invoices")).alias("actual_invoices"),
                     F.when(F.col("age") > 0, F.round("later_spend", 2).cast("double")).alias("actual_GBP"))
             for age in (1, 0)]
    return reduce(DataFrame.unionByName, parts)
