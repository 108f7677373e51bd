"""Jobs that validate and clean the recorded data."""
