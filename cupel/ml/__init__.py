"""Binary classification with MLlib: reproducible splits, training, evaluation and run tracking."""
