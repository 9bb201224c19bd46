"""Lazy DataFrame operators: cleaning, customer features, segments, reports,
clusters and dashboard figures."""
