"""ledgerlens: retail invoice analytics on Spark.

Raw invoice-line exports are typed, validated and de-duplicated into a clean
fact table; per-customer recency, frequency, spend and basket features feed
rule-based segments and k-means clusters; reports summarise revenue by month,
country, product and segment.  Every operator is a lazy DataFrame transform,
so Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
