"""Column expressions for text, timestamps, JSON values, feature hashing and classification."""
