"""Generic DataFrame operators: nesting, exact percentiles, key checks,
MERGE, change-feed application, set-based edits, the co-use graph and the
set-similarity join. They take column names as arguments and know nothing
of the warehouse tables."""
