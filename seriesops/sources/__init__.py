"""Sources and sinks: declared-schema readers, landing, sequence tables and snapshots."""
