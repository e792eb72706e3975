"""Gap analysis of care supply versus need."""
