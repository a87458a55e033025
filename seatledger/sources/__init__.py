"""Landing zone readers, raw log ingestion and storage for published tables."""
