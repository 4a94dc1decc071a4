"""Point-of-sale data: cleaning, validation, two star schemas and their reports."""
