"""Models trained on historical fleet data: state transitions, forecasting, classification and anomaly detection."""
