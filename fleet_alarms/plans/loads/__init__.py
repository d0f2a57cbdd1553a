"""Jobs that build and maintain stored episode tables."""
