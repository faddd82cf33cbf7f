"""Column-level functions used across the library."""
