"""Models for scoring, forecasting, segmentation and recommendations."""
