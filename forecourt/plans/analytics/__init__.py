"""Time-series, brand and geospatial price analytics."""
