"""Sources and sinks: raw Parquet tables, legacy SQL dump text, table writes."""
