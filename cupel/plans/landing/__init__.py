"""Pipeline for sales files in a landing folder, from bronze to the product star schema."""
