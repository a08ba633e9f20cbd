"""Statistical models for price indexes, valuations, forecasts, segmentation and early warnings."""
