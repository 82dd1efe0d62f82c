"""Spark ML models. Every fifth id is held out for testing, and features only use data up to each subject's cutoff."""
