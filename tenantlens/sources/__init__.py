"""Sources and sinks: declared schemas, the table catalog, files, lookups and paged services."""
