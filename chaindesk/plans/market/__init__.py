"""Jobs that compute option market analytics."""
