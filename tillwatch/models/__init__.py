"""Models built on historical data: leakage risk, recovery likelihood and seller anomalies."""
