"""Play message serialization, ingestion and log audits."""
