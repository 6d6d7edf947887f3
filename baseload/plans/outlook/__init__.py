"""Usage outlook: trends, anomalies, forecasts, load shapes and retirement risk."""
