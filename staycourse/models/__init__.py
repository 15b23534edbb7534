"""Training, tuning, persistence and scoring for the risk models."""
