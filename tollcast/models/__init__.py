"""Training, evaluation and inference for models of annual death counts."""
