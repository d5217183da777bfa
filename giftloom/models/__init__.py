"""Training, tuning and search for factor models."""
