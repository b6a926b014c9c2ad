"""Models trained on the business register and field visit data."""
