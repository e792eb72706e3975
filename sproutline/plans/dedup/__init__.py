"""Identify duplicate records that refer to the same child."""
