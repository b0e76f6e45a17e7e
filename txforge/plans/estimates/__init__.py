"""Approximate queries with stated error bounds, at a fraction of the cost of exact ones."""
