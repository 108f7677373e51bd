"""Jobs that turn signals into order decisions."""
