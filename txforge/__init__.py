"""Generate, label, validate and analyse card-payment data on Spark."""

__version__ = "0.1.0"
