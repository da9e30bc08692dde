"""Models for risk scoring, forecasting, segmentation, identity resolution and marketing effectiveness."""
