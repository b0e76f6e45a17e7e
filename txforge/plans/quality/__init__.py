"""Data quality checks: rule validation, goodness of fit and drift monitoring."""
