"""Segmentation, forecasting and anomaly detection models, fitted in passes over Spark tables."""
