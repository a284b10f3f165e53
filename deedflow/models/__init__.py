"""Churn, deed completion and sales forecasting models, trained on the cluster."""
