"""Split tokenised documents into pieces and pack them into training sequences."""
