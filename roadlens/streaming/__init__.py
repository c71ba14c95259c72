"""Structured Streaming jobs over the sensor topic: restart-safe landing,
deduplicated landing and live metric tables."""
