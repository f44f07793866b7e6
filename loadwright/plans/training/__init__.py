"""Jobs that train models and evaluate training runs by their scores."""
