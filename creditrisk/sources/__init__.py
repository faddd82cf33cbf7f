"""Sources and sinks: Parquet tables, raw CSV extracts and the scoring bundle."""
