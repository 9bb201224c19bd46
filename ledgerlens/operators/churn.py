"""Which customers stop buying: learned from one period, tested on the next, applied today.

Customers are described as they stood at three moments, one horizon apart.  What
those of the first moment did in the horizon after it trains a logistic model.
Its estimates for the second moment can be held against what came, and those for the last
one are about the future.  Features use only lines dated before their moment.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import MONEY_TYPE, reference_date
from ledgerlens.session import checkpointed

HORIZON_DAYS = 120
FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_tenure", "log_recent", "log_gap", "overdue", "once")


def customer_snapshots(visits: DataFrame, moments: DataFrame, horizon: int) -> DataFrame:
    """Every customer as they stood at every moment, and what they bought in the horizon after it.

    ``visits`` has customer_id, invoice_no, invoice_date and spend; ``moments`` a few rows with as_of.
    recency, frequency and monetary count what is dated before the moment; customers
    whose rounded spend is not above 0 are absent.
    """
    day = F.make_dt_interval(days=F.lit(horizon))
    at, when = F.col("as_of"), F.col("invoice_date")
    before = when < at

    def earlier(value: Column) -> Column:
        return F.when(before, value)

    days = [F.datediff(F.to_date("as_of"), F.to_date(c)).cast("double") for c in ("last", "first")]
    return (visits.where("invoice_date IS NOT NULL").crossJoin(F.broadcast(moments))
            .where(when < at + day)
            .groupBy(F.col("customer_id").alias("CustomerID"), "as_of").agg(
                F.max(earlier(when)).alias("last"), F.min(earlier(when)).alias("first"),
                F.count_distinct(earlier(F.col("invoice_no"))).alias("frequency"),
                F.sum(earlier(F.col("spend"))).alias("spend"),
                F.count(F.when(before & (when >= at - day), 1)).alias("recent"),
                F.max(~before).alias("came"),
                F.count_distinct(F.when(~before, F.col("invoice_no"))).alias("later_invoices"),
                F.coalesce(F.sum(F.when(~before, F.col("spend"))), F.lit(0)).alias("later_spend"))
            .withColumn("monetary", F.round("spend", 2).cast(MONEY_TYPE)).where("monetary > 0")
            .select("CustomerID", "as_of", days[0].alias("recency"), days[1].alias("tenure"), "frequency",
                    F.col("monetary").cast("double"), "recent", (~F.col("came")).alias("churned"),
                    "later_invoices", "later_spend"))


def _with_features(snapshots: DataFrame) -> DataFrame:
    """The model's inputs as a vector; counts and amounts by their order of magnitude."""
    gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("frequency") - 1, F.lit(1))
    named = (snapshots.withColumn("gap", gap)
             .select("*", *(F.log1p(c).alias(f"log_{c}") for c in ("recency", "frequency", "monetary", "tenure", "recent", "gap")),
                     # How long the customer has been away, against their usual time between purchases.
                     F.log1p(F.col("recency") / (F.col("gap") + 7)).alias("overdue"),
                     (F.col("frequency") == 1).cast("double").alias("once")))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="inputs").transform(named)


def aged_snapshots(clean: DataFrame, horizon: int) -> DataFrame:
    """Snapshots with model inputs at the present (``age`` 0) and one and two horizons before it."""
    visits = checkpointed(clean.groupBy("customer_id", "invoice_no", "invoice_date").agg(F.sum("total_price").alias("spend")))
    step = F.make_dt_interval(days=F.lit(horizon))
    moments = reference_date(visits).select(F.explode(F.array(
        *(F.struct((F.col("reference_date") - step * n).alias("as_of"), F.lit(n).alias("age")) for n in (0, 1, 2)))).alias("m")
    ).select("m.*")
    return checkpointed(_with_features(customer_snapshots(visits, moments.select("as_of"), horizon))
                        .join(F.broadcast(moments), "as_of").withColumn("as_of_date", F.to_date("as_of")))


def churn_risk(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Probability that each customer buys nothing for ``horizon`` days, at two moments.

    The present is the reference time of the data, where ``churned`` is still NULL; the test lies one
    horizon before it, the training snapshot two.  Without training customers everybody's risk is 0.5.
    """
    rows = aged_snapshots(clean, horizon).select(
        "CustomerID", "as_of_date", "recency", "frequency", "monetary",
        F.when(F.col("age") > 0, F.col("churned")).alias("churned"), "age", "inputs")
    past = rows.where("age = 2").select("inputs", F.col("churned").cast("double").alias("label"))
    scored = rows.where("age < 2")
    if past.isEmpty():
        risk = F.lit(0.5)
    else:
        model = LogisticRegression(featuresCol="inputs", regParam=0.002, rawPredictionCol="raw", predictionCol="guess",
                                   probabilityCol="chances").fit(past)
        scored = model.transform(scored)
        risk = vector_to_array("chances")[1]
    return scored.select("CustomerID", "as_of_date", "recency", "frequency", "monetary", "churned", risk.alias("churn_risk"))
