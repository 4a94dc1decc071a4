"""Common analytical queries on a trading company's products, customers and orders."""
