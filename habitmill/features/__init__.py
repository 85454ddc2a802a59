"""Per-user features as DataFrames. These functions build query plans and perform no table I/O."""
