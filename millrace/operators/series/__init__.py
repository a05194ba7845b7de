"""Analysis and forecasting of many time series at once."""
