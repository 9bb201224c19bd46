"""Named jobs: one function per query, each taking a session and a tables folder.

A tables folder holds ``invoice_lines.parquet`` (the raw export),
``segment_rules.parquet`` and ``cluster_centers.parquet``.  Each function
reads what it needs, composes the operators and returns the result DataFrame.
Where several branches of a query read the same per-customer or per-invoice
figures, those are computed when the function is called and written as a table
under ``spark.checkpoint.dir``.  Invoice times are read in UTC.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.rules import segment_expression
from ledgerlens.operators import affinity
from ledgerlens.operators import baskets as bk
from ledgerlens.operators import churn
from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import clustering as ml
from ledgerlens.operators import explore as ex
from ledgerlens.operators import features as ft
from ledgerlens.operators import identity, lifetime, mixture, prices
from ledgerlens.operators import reports as rp
from ledgerlens.operators import segments as sg
from ledgerlens.plans import insights
from ledgerlens.plans.segmentation_job import run_segmentation_job
from ledgerlens.session import checkpoint_root, checkpointed, use_utc
from ledgerlens.sources import clean_store as store
from ledgerlens.sources import reports as io
from ledgerlens.sources import (
    read_cluster_centers,
    read_invoice_lines,
    read_segment_rules,
    table_path,
)

# Example moments used when no snapshot time is given.
SNAPSHOT_AS_OF = "2024-07-01 00:00:00"
TRANSITION_FROM = "2024-01-01 00:00:00"
TRANSITION_TO = "2024-07-01 00:00:00"


# --- inputs ---------------------------------------------------------------

def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.clean_transactions(raw_lines(spark, tables_dir))


def branch_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of the second branch's export, ``branch_lines``."""
    use_utc(spark)
    return cl.clean_transactions(read_invoice_lines(spark, table_path(tables_dir, "branch_lines")))


def customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer aggregates, computed once and written as a table.

    Feature tables, the reference time and every branch that reads customers
    then read this small table instead of the raw lines.
    """
    return checkpointed(ft.customer_aggregates(clean(spark, tables_dir)))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.features_from_aggregates(customer_aggregates(spark, tables_dir), exact=True)


def rfm(spark: SparkSession, tables_dir: str, exact: bool = True) -> DataFrame:
    """Recency, frequency and spend, without the other customer figures."""
    return ft.rfm_from_aggregates(checkpointed(ft.rfm_aggregates(clean(spark, tables_dir))), exact)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_labels(rfm(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice totals, written once for the reports that read them several times."""
    return checkpointed(bk.invoice_totals(clean(spark, tables_dir)))


def _labels_of(totals: DataFrame) -> DataFrame:
    return sg.segment_labels(ft.rfm_table(totals, exact=True))


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_segment_rules(spark, table_path(tables_dir, "segment_rules"))


def centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cluster_centers(spark, table_path(tables_dir, "cluster_centers"))


# --- loading and cleaning -------------------------------------------------

def load_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines(spark, tables_dir)


def raw_line_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.dataset_overview(raw_lines(spark, tables_dir))


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.as_report_types(cl.type_lines(raw_lines(spark, tables_dir)))


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.parse_invoice_dates(raw_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.as_report_types(cl.fail_if_empty(clean(spark, tables_dir)))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cleaning_audit(raw_lines(spark, tables_dir))


def cleaning_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cleaning_rule_counts(raw_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.as_report_types(cl.repeated_lines(raw_lines(spark, tables_dir)))


def stage_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_lines(spark, tables_dir)
    lines = cl.clean_transactions(raw)
    return cl.stage_overview(raw, {"raw": raw, "clean": cl.as_report_types(lines), "features": ft.customer_features(lines)})


# --- customer features ----------------------------------------------------

def reference_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.reference_date(clean(spark, tables_dir))


def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm(spark, tables_dir, exact=False)


def rfm_as_of(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return ft.rfm_as_of(clean(spark, tables_dir), as_of)


def extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.extended_from_aggregates(customer_aggregates(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.features_from_aggregates(customer_aggregates(spark, tables_dir), exact=False)


def rfm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.rfm_summary(rfm(spark, tables_dir, exact=False))


# --- segments -------------------------------------------------------------

def segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.as_report_types(labels(spark, tables_dir))


def label_segments_by_rules(spark: SparkSession, tables_dir: str,
                            rule_set: str = "default") -> DataFrame:
    return sg.label_segments_by_rules(customers(spark, tables_dir), rules(spark, tables_dir),
                                      rule_set)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_summary(labels(spark, tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_profile(labels(spark, tables_dir))


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_revenue_share(labels(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_distribution(labels(spark, tables_dir))


def segment_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.segment_names(labels(spark, tables_dir))


def segment_members(spark: SparkSession, tables_dir: str, segment: str | None = None) -> DataFrame:
    return cl.as_report_types(sg.segment_members(customers(spark, tables_dir), segment))


def at_risk_customers(spark: SparkSession, tables_dir: str, min_days: int = 120,
                      min_spend: float = 500, n: int = 10) -> DataFrame:
    return sg.at_risk_customers(labels(spark, tables_dir), min_days, min_spend, n)


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.customer_kpis(labels(spark, tables_dir))


def segment_transitions(spark: SparkSession, tables_dir: str, from_date=TRANSITION_FROM,
                        to_date=TRANSITION_TO) -> DataFrame:
    return sg.segment_transitions(clean(spark, tables_dir), from_date, to_date)


def monthly_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.monthly_segment_counts(invoice_totals(spark, tables_dir))


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = invoice_totals(spark, tables_dir)
    return sg.segment_monthly_revenue(totals, _labels_of(totals))


def country_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = invoice_totals(spark, tables_dir)
    return sg.country_segment_mix(totals, _labels_of(totals))


# --- reports --------------------------------------------------------------

def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_revenue(clean(spark, tables_dir))


def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.country_revenue(clean(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return rp.top_countries(clean(spark, tables_dir), n)


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return rp.top_customers(customers(spark, tables_dir), n)


def top_products(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return rp.top_products(clean(spark, tables_dir), n)


def cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.cancellation_rates(cl.sold_and_cancelled(raw_lines(spark, tables_dir)))


def codes_with_many_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.codes_with_many_descriptions(clean(spark, tables_dir))


def multi_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.multi_country_customers(clean(spark, tables_dir))


def revenue_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = invoice_totals(spark, tables_dir)
    return rp.revenue_totals_check(
        totals, rp.monthly_revenue(totals), rp.country_revenue(totals),
        sg.segment_summary(_labels_of(totals)), ft.rfm_table(totals))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = invoice_totals(spark, tables_dir)
    return bk.basket_size_distribution(totals, _labels_of(totals))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_monthly_customers(clean(spark, tables_dir))


def approx_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_country_customers(clean(spark, tables_dir))


# --- model features and clusters ------------------------------------------

def _labelled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir).withColumn("segment", segment_expression())


def _clustered_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.clustered_customers(_labelled_customers(spark, tables_dir),
                                  centers(spark, tables_dir))


def ml_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.ml_feature_rows(customers(spark, tables_dir))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.feature_scaling_stats(ml.ml_feature_rows(customers(spark, tables_dir)))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.standardized_features(customers(spark, tables_dir))


def assign_clusters_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered_fixed(spark, tables_dir).select("CustomerID", "cluster", "distance")


def cluster_profile_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.cluster_profile(_clustered_fixed(spark, tables_dir))


def top_per_cluster_fixed(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return ml.top_per_cluster(_clustered_fixed(spark, tables_dir), n)


def customer_segments_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.customer_segments(_clustered_fixed(spark, tables_dir))


def cluster_segment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.cluster_segment_crosstab(_clustered_fixed(spark, tables_dir))


def cluster_cost_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.cluster_cost(_clustered_fixed(spark, tables_dir), centers(spark, tables_dir))


def refine_centroids_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = ml.standardize(ml.with_feature_vector(customers(spark, tables_dir)))
    return ml.refine_centers(scaled, centers(spark, tables_dir))


def fit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = ml.standardize(ml.with_feature_vector(customers(spark, tables_dir)))
    return ml.fit_clusters(scaled)


def fitted_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = ml.standardize(ml.with_feature_vector(customers(spark, tables_dir)))
    _, fitted = ml.fit_kmeans(scaled)
    return ml.cluster_profile(ml.assign_to_centers(scaled, fitted))


def soft_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of each customer's membership in four overlapping groups."""
    return mixture.soft_segments(ml.standardized_features(customers(spark, tables_dir)))


# --- purchases together and to come ----------------------------------------

def products_bought_together(spark: SparkSession, tables_dir: str, min_support: float = 0.01,
                             min_confidence: float = 0.5) -> DataFrame:
    """Cross-selling rules: who buys these products also buys that one."""
    return affinity.product_rules(clean(spark, tables_dir), min_support, min_confidence)


def churn_risk_scores(spark: SparkSession, tables_dir: str, horizon: int = churn.HORIZON_DAYS) -> DataFrame:
    """Each customer's risk of buying nothing more, for today and for a past moment that tests it."""
    return churn.churn_risk(clean(spark, tables_dir), horizon)


def customer_lifetime_value(spark: SparkSession, tables_dir: str, horizon: int = lifetime.HORIZON_DAYS) -> DataFrame:
    """How often each customer will still buy and what they will spend, with a past moment as a test."""
    return lifetime.customer_lifetime_value(clean(spark, tables_dir), horizon)


def price_change_points(spark: SparkSession, tables_dir: str, penalty: float = prices.PENALTY) -> DataFrame:
    """When each product's price changed for good, and by how much."""
    return prices.price_change_points(branch_clean(spark, tables_dir), penalty)


def merged_customer_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose number is written in several ways, and their segment once merged."""
    return identity.merged_customer_numbers(invoice_totals(spark, tables_dir))


# --- dashboard ------------------------------------------------------------

def metric_distribution(spark: SparkSession, tables_dir: str, metric: str = "monetary") -> DataFrame:
    return ex.metric_distribution(labels(spark, tables_dir), metric)


def approx_metric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.approx_metric_quartiles(labels(spark, tables_dir))


def customer_listing(spark: SparkSession, tables_dir: str, segment: str | None = None,
                     n: int = 200) -> DataFrame:
    return ex.customer_listing(customer_segments_fixed(spark, tables_dir), segment, n)


def sample_customers(spark: SparkSession, tables_dir: str, segment: str | None = None,
                     n: int = 2000, seed: int = 42) -> DataFrame:
    members = sg.segment_members(customers(spark, tables_dir), segment)
    return ex.sample_customers(members, n, seed)


# --- whole job, files and SQL ---------------------------------------------

def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint location."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def store_clean_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Clean the export into a store that reports can read; returns the lines set aside, with reasons."""
    where = location or fresh_output_dir(spark, "clean-store")
    store.store_clean_table(raw_lines(spark, tables_dir), where)
    return store.stored_failed_lines(spark, where)


def segmentation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output_dir(spark, "reports")
    return run_segmentation_job(raw_lines(spark, tables_dir), out)


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole job, writing its five reports, and count the rows written."""
    out = out_dir or fresh_output_dir(spark, "reports")
    run_segmentation_job(raw_lines(spark, tables_dir), out)
    return io.reload_reports(spark, out).select("report", "rows")


def reload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export into a fresh folder, then read every report back with its declared types."""
    out = fresh_output_dir(spark, "reports")
    run_segmentation_job(raw_lines(spark, tables_dir), out)
    return io.reload_reports(spark, out)


def sql_insights(spark: SparkSession, tables_dir: str,
                 query: str = "repeat_purchases") -> DataFrame:
    lines = clean(spark, tables_dir)
    labelled = ml.customer_segments(ml.clustered_customers(
        _labelled_customers(spark, tables_dir), centers(spark, tables_dir)))
    return insights.sql_insights(spark, labelled, cl.as_report_types(lines), query)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.customer_cohorts(clean(spark, tables_dir))
