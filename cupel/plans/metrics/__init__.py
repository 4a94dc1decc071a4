"""The company's governed metrics."""
