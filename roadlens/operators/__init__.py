"""DataFrame -> DataFrame operators over readings, messages, history and snapshots."""
