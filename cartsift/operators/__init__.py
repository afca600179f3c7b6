"""DataFrame transformations that take tables and parameters and are independent of storage paths."""
