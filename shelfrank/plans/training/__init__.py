"""Training, tuning, evaluating and updating rating models."""
