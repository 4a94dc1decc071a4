"""Data contracts: dataset schemas and validation rules declared in configuration files."""

from cupel.contracts.model import (
    Contract,
    ContractViolation,
    bundled_contract,
    load_contract,
)

__all__ = ["Contract", "ContractViolation", "bundled_contract", "load_contract"]
