"""Backtests, metrics and the boosted-tree churn model."""
