"""DataFrame operators. Each takes and returns DataFrames and is safe on streams unless noted."""
