"""Input datasets, message topics and output tables."""
