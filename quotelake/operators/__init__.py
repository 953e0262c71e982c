"""DataFrame transformations that do not modify the store."""
