"""Forecasting, risk scoring and segmentation models trained with Spark ML."""
