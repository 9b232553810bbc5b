"""Raw data readers with explicit schemas, and retry-safe table writers."""
