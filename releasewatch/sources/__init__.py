"""Sources and sinks: declared schemas, table scans, captures, the raw lake and the catalog store."""
