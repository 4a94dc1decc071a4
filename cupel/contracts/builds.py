"""Build contract tables in dependency order, based on their sources and lookups."""

from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.contracts.model import Contract
from cupel.contracts.tables import (
    QUARANTINE,
    BuildReport,
    build_table,
    quarantine_label,
)
from cupel.operators.reshape import combine_counts
from cupel.session import run_concurrently
from cupel.sources.raw import read_raw_if_exists, spread
from cupel.warehouse import Warehouse


def tables_read(contract: Contract) -> set[str]:
    if contract.source is None:
        raise ValueError(
            f"the contract {contract.dataset} names no source to build from"
        )
    return {contract.source.table, *(lookup.table for lookup in contract.lookups)}


def build_tables(
    warehouse: Warehouse, contracts: Sequence[Contract], inputs: Mapping[str, DataFrame]
) -> list[BuildReport]:
    """Build tables in topological order, running independent builds concurrently."""
    contracts_by_table = {contract.table: contract for contract in contracts}
    sorter = TopologicalSorter(
        {
            contract.table: tables_read(contract) & set(contracts_by_table)
            for contract in contracts
        }
    )
    sorter.prepare()
    reports = []
    while ready_tables := sorter.get_ready():
        builds = [
            partial(build_table, warehouse, contracts_by_table[name], inputs)
            for name in ready_tables
        ]
        reports += run_concurrently(warehouse.spark, *builds)
        sorter.done(*ready_tables)
    return reports


def summarize_daily_builds(
    warehouse: Warehouse, contracts: Sequence[Contract]
) -> DataFrame:
    """Count stored rows and rule violations per table and day (null if the table has no `ds`)."""
    group_cols, count_dfs = ["target_table", "ds"], []
    for contract in contracts:
        day = F.col("ds") if "ds" in contract.names else F.lit(None)
        group_exprs = [F.lit(quarantine_label(contract)), day.try_cast("date")]
        stored_df = (
            warehouse.read(contract.target).select(*group_exprs).toDF(*group_cols)
        )
        count_dfs.append(
            stored_df.groupBy(*group_cols).agg(F.count("*").alias("stored_rows"))
        )
    table_filter = F.col("target_table").isin(list(map(quarantine_label, contracts)))
    violation_counts_df = (
        warehouse.read(QUARANTINE, table_filter)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("rule_breaks"))
    )
    return combine_counts([*count_dfs, violation_counts_df], group_cols)


def build_from_folder(
    warehouse: Warehouse, contracts: Sequence[Contract], source_dir: str | None = None
) -> DataFrame:
    """Build the contracts' tables and return the `summarize_daily_builds` report.

    A table `bronze.x` is read from the raw table `x` in `source_dir` if it exists. All other
    inputs are read from the warehouse.
    """
    inputs = {}
    payload_tables = {
        contract.source.table
        for contract in contracts
        if contract.source and contract.source.payload_column
    }
    for name in set().union(*map(tables_read, contracts)):
        layer, _, table = name.partition(".")
        if source_dir and layer == "bronze":
            if (
                raw_df := read_raw_if_exists(warehouse.spark, source_dir, table)
            ) is not None:
                inputs[name] = spread(raw_df) if name in payload_tables else raw_df
    build_tables(warehouse, contracts, inputs)
    return summarize_daily_builds(warehouse, contracts)
