"""Bike availability by neighbourhood: a gold star schema over the contract-based silver tables."""
