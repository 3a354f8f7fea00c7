"""Model evaluation, comparison and interpretation, and prediction-based decision rules."""
