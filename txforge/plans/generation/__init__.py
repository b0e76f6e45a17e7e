"""Generate profiles, payments and compromise lists, separately or as a full dataset in one run."""
