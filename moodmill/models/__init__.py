"""Sentiment and churn models: bundles, training, evaluation and promotion."""
