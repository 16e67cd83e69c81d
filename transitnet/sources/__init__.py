"""Feed sources (CSV folders and parquet tables), the street line layer, and sinks."""
