"""Data cleaning for the one-off survey spreadsheet of sites and their children."""
