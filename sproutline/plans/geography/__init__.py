"""Geographic boundaries, legislative districts, and geocoding of child addresses."""
