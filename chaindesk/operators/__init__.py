"""DataFrame-to-DataFrame transforms. They take tables as arguments and are independent of storage paths."""
