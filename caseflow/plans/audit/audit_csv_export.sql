SELECT DISTINCT * FROM audit_log WHERE timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
