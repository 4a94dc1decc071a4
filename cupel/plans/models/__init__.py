"""Models trained on the gold tables: price direction and customer churn."""
