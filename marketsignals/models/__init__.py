"""MLlib model fitting, tuning, scoring and storage."""
