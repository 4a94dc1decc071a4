"""Customer history as slowly changing dimensions, and denormalized purchase tables."""
