"""End-to-end tests for the flows and the CLI."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel import Warehouse, cli
from cupel.plans.flows import FLOWS
from cupel.plans.zones import jobs as zone_jobs
from cupel.registry import all_queries
from tests.helpers import assert_tables_match, snapshot_tables


@pytest.fixture(scope="module")
def second_runs(spark, small_dir):
    """Check flows for idempotency concurrently, since a single flow leaves most cores idle."""

    def assert_idempotent(flow) -> None:
        warehouse = Warehouse.scratch(spark)
        flow(warehouse, small_dir)
        first_snapshot = snapshot_tables(warehouse)
        assert any(first_snapshot.values())
        flow(warehouse, small_dir)
        assert_tables_match(warehouse, first_snapshot)

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(assert_idempotent, flow) for name, flow in FLOWS.items()
        }


@pytest.mark.parametrize("name", FLOWS)
def test_flow_is_idempotent(second_runs, name):
    second_runs[name].result()


def test_cli_runs_flow_and_queries_tables(warehouse, small_dir, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    cli.main(["run", "zones", "--source", small_dir, *warehouse_args])
    assert zone_jobs.audit_integrity(warehouse).filter("NOT passed").isEmpty()
    cli.main(["tables", *warehouse_args])
    cli.main(
        [
            "sql",
            "SELECT count(*) > 0 AS has_zones FROM {gold.dim_zona}",
            *warehouse_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert "gold.fact_ocupacion" in stdout and "|true" in stdout


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "market_tier_shares", "--source", small_dir, "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == 10


def test_cli_lists_all_flows_and_queries_with_descriptions(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in [*FLOWS, *all_queries()])


@pytest.mark.parametrize("name", ["market_global_daily_fact", "weather_hourly_upsert"])
def test_query_returns_no_rows_when_source_table_is_missing(spark, tmp_path, name):
    assert all_queries()[name](spark, str(tmp_path)).collect() == []
