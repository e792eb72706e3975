"""Models that identify which town features explain care supply and predict shortages."""
