"""The bike network directory and the contract-defined silver bike tables."""
