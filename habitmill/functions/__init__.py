"""Column-level building blocks: domain constants, date helpers, row predicates and measures."""
