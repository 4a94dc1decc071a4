"""The command line: fill a warehouse from tables, files or contracts, and query or inspect it."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from cupel.contracts import load_contract
from cupel.contracts.builds import build_from_folder
from cupel.plans.flows import FLOWS, WATERMARKED_FLOWS
from cupel.plans.landing import jobs as landing_jobs
from cupel.quality.health import table_health
from cupel.registry import all_queries
from cupel.session import build_session
from cupel.sources.files import read_csv_seed
from cupel.sources.landing import LandingDataset
from cupel.warehouse import Table, Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, such as local[8]; omit with spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    source_parent = argparse.ArgumentParser(add_help=False)
    source_parent.add_argument(
        "--source", required=True, help="the folder of raw tables"
    )
    warehouse_parent = argparse.ArgumentParser(add_help=False)
    warehouse_parent.add_argument(
        "--warehouse", required=True, help="the root folder of the warehouse"
    )
    output_parent = argparse.ArgumentParser(add_help=False)
    output_parent.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    output_parent.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )

    subparsers.add_parser("list", help="describe every flow and query")
    run_parser = subparsers.add_parser(
        "run",
        parents=[source_parent, warehouse_parent],
        help="run flows into a warehouse",
    )
    run_parser.add_argument("flows", nargs="+", choices=FLOWS)
    run_parser.add_argument(
        "--lookback",
        type=float,
        default=0,
        help="hours by which to lower the station watermark",
    )
    land_parser = subparsers.add_parser(
        "land",
        parents=[warehouse_parent, output_parent],
        help="load a folder's new files",
    )
    land_parser.add_argument(
        "folder", help="where CSV, JSON, JSON-lines and Parquet files are dropped"
    )
    dataset_group = land_parser.add_mutually_exclusive_group(required=True)
    dataset_group.add_argument(
        "--dataset", help="the bronze table for whatever can be read"
    )
    dataset_group.add_argument(
        "--sales", action="store_true", help="check sales files and build gold"
    )
    land_parser.add_argument(
        "--prefix", default="", help="how the names of the files to load start"
    )
    build_parser = subparsers.add_parser(
        "build",
        parents=[warehouse_parent, output_parent],
        help="build contracts' tables",
    )
    build_parser.add_argument(
        "contracts", nargs="+", type=load_contract, help="TOML, JSON or YAML files"
    )
    build_parser.add_argument(
        "--source", help="a folder of raw tables that stand for bronze ones"
    )
    seed_parser = subparsers.add_parser(
        "seed",
        parents=[warehouse_parent, output_parent],
        help="store a hand-kept lookup",
    )
    seed_parser.add_argument(
        "table", type=Table, help="the table to replace, as layer.name"
    )
    seed_parser.add_argument("file", help="a CSV file with a header")
    seed_parser.add_argument(
        "--schema", required=True, help='its columns, as in "code string, rate int"'
    )
    query_parser = subparsers.add_parser(
        "query", parents=[source_parent, output_parent], help="run one query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    subparsers.add_parser(
        "tables",
        parents=[warehouse_parent, output_parent],
        help="report on the stored tables",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parent, output_parent], help="query the stored tables"
    )
    sql_parser.add_argument(
        "statement", help="Spark SQL that names tables as {layer.table}"
    )
    return parser


def _print_flows_and_queries() -> None:
    for heading, functions in {"Flows": FLOWS, "Queries": all_queries()}.items():
        print(f"{heading}:")
        for name, function in sorted(functions.items()):
            print(f"  {name}: {getdoc(function).splitlines()[0]}")


def _run_flows(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for flow in map(FLOWS.get, args.flows):
        if flow in WATERMARKED_FLOWS:
            flow(warehouse, args.source, timedelta(hours=args.lookback))
        else:
            flow(warehouse, args.source)


def _ingest_landing_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.sales:
        dataset = replace(landing_jobs.SALES_LANDING, prefix=args.prefix)
        landing_jobs.run(warehouse, dataset.new_files(warehouse, args.folder), dataset)
    else:
        dataset = LandingDataset(args.dataset, prefix=args.prefix)
        dataset.load_folder(warehouse, args.folder)
    return landing_jobs.reconcile_folder(warehouse, dataset, args.folder)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "query":
        return all_queries()[args.name](spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    match args.command:
        case "land":
            return _ingest_landing_files(warehouse, args)
        case "build":
            return build_from_folder(warehouse, args.contracts, args.source)
        case "seed":
            warehouse.replace(args.table, read_csv_seed(spark, args.file, args.schema))
            return warehouse.read(args.table)
        case "sql":
            return warehouse.sql(args.statement)
        case _:
            return table_health(warehouse, warehouse.tables())


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_flows_and_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "run":
        _run_flows(Warehouse(spark, args.warehouse), args)
    elif args.output:
        _run_command(spark, args).write.parquet(args.output)
    else:
        _run_command(spark, args).show(args.show, truncate=False)
