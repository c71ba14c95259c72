"""Readers for the stored tables, the raw lake, the topic and the snapshots."""
