"""Models trained on the reports: forecasting, risk scoring, code imputation and seasonal profiling."""
