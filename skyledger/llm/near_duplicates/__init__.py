"""Near-duplicate document clustering based on word shingle similarity."""
