"""Sources and sinks: the raw export tables, landed CSV files and stored snapshots."""
