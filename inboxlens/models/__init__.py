"""Correlations and the two campaign-success models, fitted with Spark MLlib."""
