"""DataFrame transformations: each takes and returns DataFrames (or Columns)."""
