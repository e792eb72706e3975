"""General-purpose DataFrame operators, independent of the child care domain."""
