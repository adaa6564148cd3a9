"""Column functions: linear scoring, class probabilities, response formats and evaluation metrics."""
