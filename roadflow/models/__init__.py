"""Models trained on the hourly time series: forecasting, classification, clustering and baselines."""
