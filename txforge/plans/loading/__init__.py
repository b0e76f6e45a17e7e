"""Load raw files into typed tables and keep those tables up to date."""
