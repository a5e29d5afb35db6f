"""Incident ETL on Spark: feeds in, one analysis-ready incident table out."""
