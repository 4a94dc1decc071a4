"""The data contract model and its TOML, JSON and YAML loaders.

Each class mirrors one section of the file. Unknown keys raise an error, so a typo cannot silently
disable a rule. See the contracts in `specs/` for examples of every section.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from importlib import resources
from pathlib import Path
from typing import Any

from cupel.functions.dates import ISO_DATE
from cupel.warehouse import Table

try:
    import yaml
except ImportError:
    yaml = None


class ContractViolation(ValueError):
    """Raised when a batch as a whole violates its contract."""


@dataclass(frozen=True)
class Field:
    """A column definition: its source, parsing options and constraints."""

    name: str
    type: str = "string"
    nullable: bool = True
    # SQL expression over the source row; defaults to the source column of the same name.
    expr: str | None = None
    # The lookup table that supplies the column instead of the source.
    lookup: str | None = None
    # SQL expression over the table's other columns, evaluated after casts and lookup joins.
    formula: str | None = None
    # Normalisation steps applied to strings before casting; keys of `rows.NORMALISERS`.
    normalise: Sequence[str] = ()
    date_layouts: Sequence[str] = (ISO_DATE,)
    # Replaces null or blank values, but not values that fail to parse.
    default: Any = None
    # Value constraints, keyed by their names in `rows.VALUE_RULES`.
    rules: Mapping[str, Any] = field(default_factory=dict)
    description: str = ""


@dataclass(frozen=True)
class FileFormat:
    """The format of the dataset's landing files, which are matched by filename `prefix`."""

    type: str = "csv"
    encoding: str = "utf-8"
    delimiter: str = ","
    prefix: str = ""


@dataclass(frozen=True)
class Source:
    """The source table and row filters used to build a contract's table."""

    table: str
    # The capture timestamp column.
    time: str | None = None
    # Derived columns, as SQL expressions, available to `where`, `latest_per` and the fields.
    derive: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    # Keep only the latest snapshot per group of these columns; an empty list means latest overall.
    latest_per: Sequence[str] | None = None
    # A JSON column and its schema; fields can reference the parsed document as `payload`.
    payload_column: str | None = None
    payload_schema: str | None = None
    # Sort order for primary key deduplication: source columns, each optionally followed by `desc`.
    keep_first_by: Sequence[str] = ()


@dataclass(frozen=True)
class Lookup:
    """An equi-join. `match` maps contract columns to the lookup key, which must be unique."""

    table: str
    match: Mapping[str, str]
    how: str = "left"
    # If the table is missing, an optional lookup leaves its columns null.
    optional: bool = False


@dataclass(frozen=True)
class QualityRule:
    """A row is quarantined if the SQL condition is true; a null result is not a violation."""

    name: str
    quarantine_if: str
    description: str = ""


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint that accepts exactly one otherwise valid row per key."""

    columns: Sequence[str]
    # SQL sort expressions over the parsed row. The lowest value is kept; later ones break ties.
    prefer: Sequence[str] = ()


@dataclass(frozen=True)
class ForeignKey:
    name: str
    columns: Sequence[str]
    references: str
    referenced_columns: Sequence[str] | None = None


@dataclass(frozen=True)
class Check:
    """A SQL check constraint used to audit stored rows; a null result passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class History:
    """Settings for building a slowly changing dimension from change records."""

    business_key: Sequence[str]
    effective_at: str
    # Tie-breaker column for records with the same effective time; the highest value is kept.
    sequence: str
    tracked_columns: Sequence[str]
    remembered_columns: Sequence[str] = ()


_SECTION_TYPES = {
    "format": FileFormat,
    "source": Source,
    "unique": Unique,
    "history": History,
}
_LIST_ITEM_TYPES = {
    "columns": Field,
    "lookups": Lookup,
    "quality_rules": QualityRule,
    "foreign_keys": ForeignKey,
    "checks": Check,
}


@dataclass(frozen=True)
class Contract:
    dataset: str
    version: str
    table: str
    description: str = ""
    columns: Sequence[Field] = ()
    primary_key: Sequence[str] = ()
    primary_key_name: str | None = None
    partition_by: Sequence[str] = ()
    allow_new_columns: bool = True
    format: FileFormat = FileFormat()
    source: Source | None = None
    lookups: Sequence[Lookup] = ()
    quality_rules: Sequence[QualityRule] = ()
    unique: Unique | None = None
    foreign_keys: Sequence[ForeignKey] = ()
    checks: Sequence[Check] = ()
    history: History | None = None

    def __post_init__(self) -> None:
        source = self.source
        if source is None:
            return
        valid_lookups = {None, *(lookup.table for lookup in self.lookups)}
        requirements = {
            "its key among its columns": set(self.primary_key) <= set(self.names),
            "its partitioning among its columns": set(self.partition_by)
            <= set(self.names),
            "a join for every lookup": all(
                column.lookup in valid_lookups for column in self.columns
            ),
            "a primary_key for keep_first_by": self.primary_key
            or not source.keep_first_by,
            "keep_first_by in place of unique": self.unique is None,
            "a time for latest_per": source.time or source.latest_per is None,
            "a payload_schema": source.payload_schema or not source.payload_column,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the contract {self.dataset} needs {' and '.join(unmet)}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Contract:
        def parse_section(name: str, content: Any) -> Any:
            if name in _LIST_ITEM_TYPES:
                return tuple(_LIST_ITEM_TYPES[name](**entry) for entry in content)
            return (
                _SECTION_TYPES[name](**content) if name in _SECTION_TYPES else content
            )

        try:
            return cls(
                **{
                    name: parse_section(name, content)
                    for name, content in config.items()
                }
            )
        except TypeError as error:
            raise ValueError(
                f"malformed contract {config.get('dataset')}: {error}"
            ) from error

    @property
    def target(self) -> Table:
        return Table(self.table, tuple(self.primary_key), tuple(self.partition_by))

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        """Required input columns: non-nullable, with no default, and not computed or looked up."""
        return [
            column.name
            for column in self.columns
            if column.default is None
            and not (column.nullable or column.expr or column.lookup or column.formula)
        ]


def load_contract(path: str | Path) -> Contract:
    """Read a `.toml` or `.json` contract, or a `.yaml` one if PyYAML is installed."""
    path = Path(path)
    parsers = {".toml": tomllib.loads, ".json": json.loads}
    if yaml is not None:
        parsers |= {".yaml": yaml.safe_load, ".yml": yaml.safe_load}
    if path.suffix not in parsers:
        raise ValueError(
            f"cannot read {path.name}; the formats at hand are {', '.join(parsers)}"
        )
    return Contract.from_dict(parsers[path.suffix](path.read_text(encoding="utf-8")))


@cache
def bundled_contract(name: str) -> Contract:
    """Load a contract bundled with the library."""
    text = (resources.files("cupel.contracts") / "specs" / f"{name}.toml").read_text(
        "utf-8"
    )
    return Contract.from_dict(tomllib.loads(text))
