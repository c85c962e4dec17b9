"""Models trained on telemetry: power curves, forecasts, faults, clusters and outliers."""
