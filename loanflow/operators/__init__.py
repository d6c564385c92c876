"""General-purpose DataFrame operators designed to handle key skew."""
