"""Build tables from their contracts, routing invalid rows to a shared quarantine table."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.contracts.model import Contract, ContractViolation, Lookup
from cupel.contracts.rows import broken_rules, parse_fields, build_rules
from cupel.functions.columns import alias_columns, or_else, quoted
from cupel.functions.dates import date_of, time_literal
from cupel.functions.labels import display_name
from cupel.functions.payloads import parse_json
from cupel.operators.ranking import first_per_key
from cupel.operators.reshape import with_columns_no_pushdown
from cupel.scratch import checkpoint
from cupel.sources.scans import get_latest_snapshots
from cupel.warehouse import Partitions, Replacement, Table, Warehouse, with_lineage
from cupel.warehouse.merges import build_partition_filter

log = logging.getLogger(__name__)

QUARANTINE = Table(
    "silver.quarantine", partition_by=("target_table", "target_partition")
)
# Preserve null fields and microsecond precision when serializing quarantined records to JSON.
RECORD_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class BuildReport(NamedTuple):
    table: str
    rows_written: int
    # Number of violations, counted once per row and violated rule.
    rule_breaks: int


def select_source(
    contract: Contract,
    source_df: DataFrame,
    only: Column | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add the derived columns and select the source rows to process.

    `only` is a partition filter; `as_of` excludes rows captured after that timestamp.
    """
    spec = contract.source
    df = source_df.withColumns({name: F.expr(sql) for name, sql in spec.derive.items()})
    if spec.where:
        df = df.filter(spec.where)
    if only is not None:
        df = df.filter(only)
    if as_of is not None:
        df = df.filter(F.col(spec.time) <= time_literal(as_of))
    if spec.latest_per is not None:
        df = get_latest_snapshots(df, spec.time, spec.latest_per)
    return df


def evaluate(
    contract: Contract,
    source_df: DataFrame,
    lookup_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Cast, enrich, validate and deduplicate the output of `select_source`.

    Rules can reference the typed columns, and the source row as `src`. They run before
    deduplication so that only invalid rows carry their raw record through the shuffle, but they do
    not affect which duplicate is kept.
    """
    spec = contract.source
    df = _cast_source_rows(contract, source_df)
    for lookup in contract.lookups:
        df = _join_lookup(df, contract, lookup, (lookup_dfs or {}).get(lookup.table))
    for field in contract.columns:
        if field.formula:
            df = df.withColumn(field.name, F.expr(field.formula).try_cast(field.type))

    sort_keys, order_by = {}, []
    for index, sort_expr in enumerate(spec.keep_first_by):
        name = sort_expr.removesuffix(" desc")
        sort_alias = f"_order{index}"
        sort_keys[sort_alias] = F.col("src")[name]
        order_by.append(
            F.asc_nulls_last(sort_alias)
            if name == sort_expr
            else F.desc_nulls_last(sort_alias)
        )

    record_json = F.to_json("src", RECORD_OPTIONS)
    captured_at = F.col("src")[spec.time] if spec.time else F.lit(None)
    evaluated_df = df.withColumn("_broken", broken_rules(build_rules(contract))).select(
        *contract.names,
        *alias_columns(sort_keys),
        "_broken",
        captured_at.try_cast("timestamp_ntz").alias("_captured_at"),
        F.when(F.col("_broken").isNotNull(), record_json).alias("_record"),
    )
    if order_by:
        evaluated_df = first_per_key(evaluated_df, contract.primary_key, order_by)
    return evaluated_df.drop(*sort_keys)


def get_valid_rows(contract: Contract, evaluated_df: DataFrame) -> DataFrame:
    return evaluated_df.filter(F.col("_broken").isNull()).select(*contract.names)


def quarantine_label(contract: Contract) -> str:
    """Return the table's quarantine label, omitting `silver.` as the quarantine is in silver."""
    return contract.table.removeprefix("silver.")


def rule_breaks(contract: Contract, evaluated_df: DataFrame) -> DataFrame:
    """Return one quarantine record per evaluated row and violated rule."""
    descriptions = {rule.name: rule.description for rule in build_rules(contract)}
    entity_id = F.col(contract.primary_key[0]) if contract.primary_key else F.lit(None)
    return evaluated_df.withColumn("_rule", F.explode("_broken")).select(
        *_quarantine_partition(contract),
        F.col("_rule").alias("rule_name"),
        display_name("_rule", descriptions).alias("rule_description"),
        entity_id.cast("string").alias("entity_id"),
        F.col("_captured_at").alias("ts"),
        date_of("_captured_at").alias("ds"),
        F.col("_record").alias("record"),
    )


def write_table(
    warehouse: Warehouse,
    contract: Contract,
    evaluated_df: DataFrame,
    only: Column | None = None,
) -> BuildReport:
    """Overwrite the evaluated partitions of the target table and its quarantine records together.

    A partition is emptied if all its rows moved into or out of quarantine, or if it matches `only`
    and no longer has any rows. New contract columns are added to the schema. Nothing is written if
    the result would contain a duplicate primary key.
    """
    table = contract.target
    source_table = contract.source.table
    evaluated_df = checkpoint(evaluated_df)
    partitions_df = target_partitions = quarantine_partitions = None
    if warehouse.exists(table):
        new_cols = set(contract.names) - set(warehouse.schema(table).names)
        if new_cols and not contract.allow_new_columns:
            raise ContractViolation(
                f"{table.name} may not gain {', '.join(sorted(new_cols))}"
            )
        partitions_df = evaluated_df.select(*table.partition_by)
        if only is not None and table.partition_by:
            partitions_df = partitions_df.unionByName(
                _get_stored_partitions(warehouse, contract).filter(only)
            )
        target_partitions = Partitions.of(table, partitions_df)
        # An unpartitioned table is always fully overwritten, even when the input is empty.
        label_source_df = (
            partitions_df if table.partition_by else warehouse.spark.range(1)
        )
        labels_df = label_source_df.select(*_quarantine_partition(contract))
        quarantine_partitions = Partitions.of(QUARANTINE, labels_df)

    valid_df = get_valid_rows(contract, evaluated_df)
    _require_unique_key(warehouse, contract, valid_df, partitions_df)
    violations_df = with_lineage(
        rule_breaks(contract, evaluated_df), source_table, contract.version
    )
    row_counts = warehouse.replace_together(
        Replacement(
            table,
            with_lineage(valid_df, source_table, contract.version),
            target_partitions,
        ),
        Replacement(QUARANTINE, violations_df, quarantine_partitions),
    )
    report = BuildReport(table.name, *row_counts)
    log.info("%s", report)
    return report


def build_table(
    warehouse: Warehouse,
    contract: Contract,
    inputs: Mapping[str, DataFrame] | None = None,
    only: Column | None = None,
    as_of: datetime | None = None,
) -> BuildReport:
    """Build or refresh a contract's table. Tables not in `inputs` are read from the warehouse.

    `only` is a predicate on the partition columns that limits the run to matching partitions.
    """

    def resolve_input(name: str) -> DataFrame | None:
        return (
            inputs[name]
            if name in (inputs or {})
            else warehouse.read_if_exists(Table(name))
        )

    source_df = resolve_input(contract.source.table)
    if source_df is None:
        raise LookupError(f"{contract.table} needs the table {contract.source.table}")
    lookup_dfs = {
        lookup.table: resolve_input(lookup.table) for lookup in contract.lookups
    }
    selected_df = select_source(contract, source_df, only, as_of)
    return write_table(
        warehouse, contract, evaluate(contract, selected_df, lookup_dfs), only
    )


def _require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    key_counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))
    if duplicate := key_counts_df.filter("_copies > 1").first():
        raise ContractViolation(
            f"{table_name} has {duplicate[-1]} rows for {dict(zip(key_cols, duplicate))}"
        )


def _require_unique_key(
    warehouse: Warehouse,
    contract: Contract,
    valid_df: DataFrame,
    partitions_df: DataFrame | None,
) -> None:
    """Check primary key uniqueness across new rows and stored partitions that could conflict."""
    table = contract.target
    partition_cols_in_key = [name for name in table.partition_by if name in table.key]
    check_other_partitions = partitions_df is not None and len(
        partition_cols_in_key
    ) < len(table.partition_by)
    if not table.key or (contract.source.keep_first_by and not check_other_partitions):
        return
    keys_df = valid_df.select(*table.key)
    if check_other_partitions:
        other_partitions_filter = build_partition_filter(
            valid_df, partition_cols_in_key
        ) & ~build_partition_filter(partitions_df, table.partition_by)
        keys_df = keys_df.union(
            warehouse.read(table, other_partitions_filter).select(*table.key)
        )
    _require_unique(keys_df, table.key, table.name)


def _get_stored_partitions(warehouse: Warehouse, contract: Contract) -> DataFrame:
    """Return the target partitions that have rows in the table or in the quarantine."""
    target_partitions_df = warehouse.partitions(contract.target)
    if not warehouse.exists(QUARANTINE):
        return target_partitions_df
    labels_df = warehouse.partitions(QUARANTINE)
    raw_values = F.split("target_partition", ",", len(target_partitions_df.columns))
    partition_values = [
        F.nullif(F.get(raw_values, index), F.lit("null")).try_cast(field.dataType)
        for index, field in enumerate(target_partitions_df.schema)
    ]
    quarantine_partitions_df = labels_df.filter(
        F.col("target_table") == quarantine_label(contract)
    )
    return target_partitions_df.union(
        quarantine_partitions_df.select(*partition_values)
    )


def _cast_source_rows(contract: Contract, source_df: DataFrame) -> DataFrame:
    spec = contract.source
    raw_cols = [quoted(name) for name in source_df.columns if name not in spec.derive]
    if spec.payload_column:
        payload = parse_json(spec.payload_column, spec.payload_schema)
        source_df = with_columns_no_pushdown(source_df, {"_payload": payload})
    df = source_df.withColumn("src", F.struct(*raw_cols))
    if spec.payload_column:
        df = df.withColumn("payload", F.col("_payload"))

    missing_cols = [name for name in contract.required if name not in df.columns]
    if missing_cols:
        raise ContractViolation(
            f"{spec.table} lacks the columns {', '.join(missing_cols)}"
        )
    source_fields = [
        field for field in contract.columns if not (field.lookup or field.formula)
    ]
    field_exprs = {
        field.name: F.expr(field.expr or quoted(field.name))
        for field in source_fields
        if field.expr or field.name in df.columns
    }
    return parse_fields(df.select("src", *alias_columns(field_exprs)), source_fields)


def _join_lookup(
    df: DataFrame, contract: Contract, lookup: Lookup, lookup_df: DataFrame | None
) -> DataFrame:
    lookup_fields = [
        field for field in contract.columns if field.lookup == lookup.table
    ]
    if lookup_df is None:
        if not lookup.optional:
            raise LookupError(f"{contract.table} needs the table {lookup.table}")
        return parse_fields(df, lookup_fields)
    lookup_key_cols = list(lookup.match.values())
    _require_unique(
        lookup_df.dropna(subset=lookup_key_cols), lookup_key_cols, lookup.table
    )
    field_exprs = {
        field.name: F.expr(field.expr or quoted(field.name)) for field in lookup_fields
    }
    join_keys = {
        left_col: F.col(right_col) for left_col, right_col in lookup.match.items()
    }
    joined_df = df.join(
        lookup_df.select(*alias_columns(join_keys), *alias_columns(field_exprs)),
        list(join_keys),
        lookup.how,
    )
    return parse_fields(joined_df, lookup_fields)


def _quarantine_partition(contract: Contract) -> list[Column]:
    partition_values = [
        or_else(F.col(name).cast("string"), "null") for name in contract.partition_by
    ]
    return [
        F.lit(quarantine_label(contract)).alias("target_table"),
        F.concat_ws(",", *partition_values or [F.lit("all")]).alias("target_partition"),
    ]
