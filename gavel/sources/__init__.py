"""Data access for input tables, store tables and the product dimension."""
