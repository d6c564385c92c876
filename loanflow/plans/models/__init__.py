"""Scorecards, model diagnostics, customer segmentation, forecasting and anomaly detection."""
