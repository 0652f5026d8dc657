"""Data quality reports: source profiles, audits, quarantine triage and anomaly detection."""
