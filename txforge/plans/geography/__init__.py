"""Spatial analysis of customer and terminal locations and their proximity."""
