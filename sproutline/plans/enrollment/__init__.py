"""Monthly student enrollment and funding."""
