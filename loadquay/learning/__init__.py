"""Models trained on landed data to support ingestion of the remaining data."""
