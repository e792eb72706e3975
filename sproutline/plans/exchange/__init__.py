"""Data exchange with external systems: databases, web services and delivered files."""
