"""DataFrame-to-DataFrame steps. Every operator takes and returns DataFrames."""
