"""Fraud signals and evaluation of the baseline detectors that use them."""
