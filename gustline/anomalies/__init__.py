"""Alternative anomaly detection rules, threshold tuning and triage."""
