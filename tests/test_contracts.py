import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel import Table, cli
from cupel.contracts import Contract, ContractViolation, load_contract
from cupel.contracts.model import Field
from cupel.contracts.rows import conform, validate_rows
from cupel.contracts.tables import QUARANTINE, build_table
from cupel.plans.networks import jobs, queries, sql
from cupel.plans.networks.silver import AVAILABILITY, SNAPSHOTS, STATIONS
from cupel.quality.integrity import (
    IntegrityError,
    audit_contracts,
    count_duplicates,
    assert_audits_pass,
)
from cupel.sources.raw import SCHEMAS, read_raw
from tests.bikes import at, reading, snapshots
from tests.helpers import assert_matches_sql, assert_rows

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
PARCELS_CONTRACT = {
    "dataset": "parcels",
    "version": "2.1",
    "table": "gold.parcels",
    "primary_key": ["parcel_id"],
    "partition_by": ["ds"],
    "source": {
        "table": "bronze.parcels",
        "where": "grams <> 'void'",
        "keep_first_by": ["seq desc"],
    },
    "columns": [
        {"name": "parcel_id", "type": "int", "nullable": False},
        {"name": "ds", "type": "date"},
        {
            "name": "depot",
            "normalise": ["trim", "upper"],
            "rules": {"pattern": "[A-Z]+"},
        },
        {
            "name": "weight",
            "type": "int",
            "expr": "grams",
            "rules": {"gt": 0, "le": 9000},
        },
        {
            "name": "rate",
            "type": "int",
            "expr": "cents_per_gram",
            "lookup": "silver.depots",
        },
        {"name": "price", "type": "bigint", "formula": "weight * rate"},
    ],
    "lookups": [{"table": "silver.depots", "match": {"depot": "code"}}],
    "quality_rules": [
        {"name": "unweighed", "quarantine_if": "weight IS NULL AND src.grams <> ''"}
    ],
    "foreign_keys": [
        {
            "name": "fk_depot",
            "columns": ["depot"],
            "references": "silver.depots",
            "referenced_columns": ["code"],
        }
    ],
    "checks": [{"name": "cheap", "condition": "price < 50"}],
}
DEPOTS = Table("silver.depots")


@pytest.fixture
def build(spark, warehouse):
    """Return a function that builds the parcels table from `(parcel_id, ds, depot, grams)` rows."""
    depots_df = spark.createDataFrame(
        [("A", "3")], "code string, cents_per_gram string"
    )
    warehouse.replace(DEPOTS, depots_df)

    def build_parcels(*rows, contract=Contract.from_dict(PARCELS_CONTRACT), **options):
        source_df = spark.createDataFrame(
            [(seq, *row) for seq, row in enumerate(rows)],
            "seq int, parcel_id int, ds date, depot string, grams string",
        )
        return build_table(
            warehouse, contract, {"bronze.parcels": source_df}, **options
        )

    return build_parcels


def test_json_and_yaml_load_same_contract(tmp_path):
    yaml = pytest.importorskip("yaml")
    (tmp_path / "a.json").write_text(json.dumps(PARCELS_CONTRACT))
    (tmp_path / "a.yaml").write_text(yaml.safe_dump(PARCELS_CONTRACT))
    assert load_contract(tmp_path / "a.json") == load_contract(tmp_path / "a.yaml")


def test_unknown_key_or_rule_raises(spark):
    with pytest.raises(ValueError, match="nulable"):
        Contract.from_dict(
            PARCELS_CONTRACT | {"columns": [{"name": "id", "nulable": False}]}
        )
    with pytest.raises(ValueError, match="gte"):
        validate_rows(
            spark.range(1),
            Contract("d", "1", "silver.d", columns=[Field("id", rules={"gte": 1})]),
        )


@pytest.mark.parametrize(
    "change", [{"primary_key": []}, {"partition_by": ["day"]}, {"lookups": []}]
)
def test_inconsistent_contract_raises(change):
    with pytest.raises(ValueError, match="needs"):
        Contract.from_dict(PARCELS_CONTRACT | change)


def test_builds_table_from_user_contract(warehouse, build):
    report = build(
        (1, MONDAY, "a", "10"),
        (1, MONDAY, " a ", "20"),
        (2, MONDAY, "b", ""),
        (3, MONDAY, "a1", "heavy"),
        (4, MONDAY, "a", "void"),
    )
    assert report == ("gold.parcels", 2, 2)
    contract = Contract.from_dict(PARCELS_CONTRACT)
    stored_df = warehouse.read(contract.target).select(
        *contract.names, "_contract_version"
    )
    assert_rows(
        stored_df,
        [(1, MONDAY, "A", 20, 3, 60, "2.1"), (2, MONDAY, "B", None, None, None, "2.1")],
    )
    violations_df = warehouse.read(QUARANTINE).select(
        "entity_id", "rule_name", "_source_table"
    )
    assert_rows(
        violations_df,
        [("3", rule, "bronze.parcels") for rule in ("depot_pattern", "unweighed")],
    )

    audit_df = audit_contracts(
        [contract], {contract.table: stored_df, DEPOTS.name: warehouse.read(DEPOTS)}
    )
    assert_rows(
        audit_df,
        [("pk_parcels", 2, 0, True), ("fk_depot", 2, 1, False), ("cheap", 2, 1, False)],
    )


def test_only_processed_partitions_change_in_target_and_quarantine(warehouse, build):
    def read_outcomes():
        valid_df = warehouse.read(Table("gold.parcels")).select(
            "parcel_id", F.lit("kept")
        )
        return valid_df.union(
            warehouse.read(QUARANTINE).select(
                F.col("entity_id").cast("int"), "rule_name"
            )
        )

    build((1, MONDAY, "a", "-1"), (2, TUESDAY, "a", "1"))
    corrected_rows = [(1, MONDAY, "a", "1"), (2, TUESDAY, "a", "9999")]
    build(*corrected_rows, only=F.col("ds") == MONDAY)
    assert_rows(read_outcomes(), [(1, "kept"), (2, "kept")])
    build(*corrected_rows, only=F.col("ds") == TUESDAY)
    assert_rows(read_outcomes(), [(1, "kept"), (2, "weight_le")])


def test_selected_partitions_are_cleared_when_source_is_empty(warehouse, build):
    wednesday = date(2025, 1, 8)
    build((1, MONDAY, "a", "1"), (2, TUESDAY, "a", "-1"), (3, wednesday, "a", "1"))
    build(only=F.col("ds") < wednesday)
    assert_rows(warehouse.read(Table("gold.parcels")).select("parcel_id"), [(3,)])
    assert warehouse.read(QUARANTINE).isEmpty()


def test_rejects_duplicate_primary_and_lookup_keys(warehouse, build):
    contract = Contract.from_dict(PARCELS_CONTRACT)
    build((1, MONDAY, "a", "1"))
    with pytest.raises(ContractViolation, match="gold.parcels has 2 rows"):
        build((1, TUESDAY, "a", "1"))
    no_dedup_contract = replace(
        contract, source=replace(contract.source, keep_first_by=())
    )
    with pytest.raises(ContractViolation, match="gold.parcels has 2 rows"):
        build((2, MONDAY, "a", "1"), (2, MONDAY, "a", "2"), contract=no_dedup_contract)
    warehouse.append(DEPOTS, warehouse.read(DEPOTS))
    with pytest.raises(ContractViolation, match="silver.depots has 2 rows"):
        build((2, MONDAY, "a", "1"))
    assert_rows(
        warehouse.read(contract.target).select("parcel_id", "ds"), [(1, MONDAY)]
    )


def test_cli_builds_user_contracts_in_dependency_order(spark, warehouse, tmp_path):
    parcels = [
        (0, 1, MONDAY, "a", "20"),
        (1, 2, MONDAY, "a", "2"),
        (2, 3, MONDAY, "a", "-1"),
    ]
    schema = "seq int, parcel_id int, ds date, depot string, grams string"
    spark.createDataFrame(parcels, schema).write.parquet(
        f"{tmp_path}/raw/parcels.parquet"
    )
    downstream_contract = {
        **{"dataset": "dear", "version": "1", "table": "gold.dear"},
        "source": {"table": "gold.parcels", "where": "price > 50"},
        "columns": [{"name": "parcel_id", "type": "int"}],
    }
    files = {
        "dear.json": json.dumps(downstream_contract),
        "parcels.json": json.dumps(PARCELS_CONTRACT),
    }
    for name, text in (files | {"depots.csv": "code,cents_per_gram\nA,3\n"}).items():
        (tmp_path / name).write_text(text)

    warehouse_args = ["--warehouse", warehouse.root]
    depots_schema = "code string, cents_per_gram int"
    cli.main(
        [
            "seed",
            DEPOTS.name,
            f"{tmp_path}/depots.csv",
            "--schema",
            depots_schema,
            *warehouse_args,
        ]
    )
    options = [
        "--source",
        f"{tmp_path}/raw",
        "--output",
        f"{tmp_path}/report",
        *warehouse_args,
    ]
    cli.main(["build", *(f"{tmp_path}/{name}" for name in files), *options])
    assert_rows(warehouse.read(Table("gold.dear")).select("parcel_id"), [(1,)])
    totals_df = spark.read.parquet(f"{tmp_path}/report").groupBy("target_table").sum()
    assert_rows(totals_df, [("gold.parcels", 2, 1), ("gold.dear", 1, 0)])


def test_schema_evolution_requires_allow_new_columns(warehouse, build):
    contract = Contract.from_dict(PARCELS_CONTRACT)
    evolved_contract = replace(
        contract,
        columns=[*contract.columns, Field("insured", "boolean", default=False)],
    )
    build((1, MONDAY, "a", "1"))
    with pytest.raises(ContractViolation, match="insured"):
        build(
            (2, TUESDAY, "a", "1"),
            contract=replace(evolved_contract, allow_new_columns=False),
        )
    build((2, TUESDAY, "a", "1"), contract=evolved_contract)
    assert_rows(
        warehouse.read(evolved_contract.target).select("parcel_id", "insured"),
        [(1, None), (2, False)],
    )


def test_null_in_required_gold_column_raises(spark):
    contract = Contract(
        "d", "1", "gold.d", columns=[Field("id", "int", nullable=False)]
    )
    with pytest.raises(Exception, match="gold.d.id is null"):
        conform(spark.createDataFrame([(None,)], "id bigint"), contract).collect()


def test_failed_required_audit_raises(spark):
    with pytest.raises(IntegrityError, match="unique: 2"):
        assert_audits_pass(
            {
                "unique": count_duplicates(
                    spark.createDataFrame([(1,)] * 3, "id int"), ["id"]
                )
            }
        )


def test_invalid_first_duplicate_is_quarantined_despite_valid_later_row(
    spark, warehouse
):
    snapshots_df = snapshots(
        spark, reading(0, free_bikes=-1, empty_slots=-1), reading(0), reading(1)
    )
    for _ in range(2):
        assert build_table(warehouse, AVAILABILITY, {SNAPSHOTS.table: snapshots_df})[
            1:
        ] == (1, 2)
    assert warehouse.read(QUARANTINE).count() == 2


def test_builds_daily_stations_as_of_earlier_time(spark, warehouse):
    snapshots_df = snapshots(
        spark, reading(1, "early"), reading(2, "late"), reading(0.5, "other", "m")
    )
    for as_of, expected_id in [(at(1.5), "early"), (None, "late")]:
        jobs.build_stations(warehouse, snapshots_df, as_of=as_of)
        assert_rows(
            warehouse.read(STATIONS.target).select("station_id"),
            [(expected_id,), ("other",)],
        )


def test_quarantine_stores_every_violation_with_source_row(spark, source_dir):
    violations_df = queries.contract_rule_quarantine(spark, source_dir)
    assert_matches_sql(violations_df.drop("record"), sql.RULE_BREAKS, source_dir)
    for table, operator in {"bike_networks": "=", "station_snapshots": "<>"}.items():
        source_df = read_raw(spark, source_dir, table)
        records_df = violations_df.filter(f"target_table {operator} 'networks'")
        parsed_df = records_df.select(
            F.from_json("record", source_df.schema).alias("row")
        ).select("row.*")
        assert not parsed_df.isEmpty() and parsed_df.subtract(source_df).isEmpty()
        assert list(json.loads(records_df.first().record)) == source_df.columns


def test_directory_preserves_raw_text_and_is_overwritten_per_run(spark, warehouse):
    def make_response_df(hours, *entries):
        body = f'{{"networks": [{", ".join(entries)}]}}'
        return spark.createDataFrame(
            [(hours, "networks", None, 200, body, at(hours))],
            SCHEMAS["bike_responses"],
        )

    full_entry = """{"id": "a", "name": 1.50, "company": [ "\\u00d1u 😀" ], "license": {"free": true},
        "location": {"latitude": 0.00050}}"""
    jobs.ingest_directory(
        warehouse,
        make_response_df(1, '{"id": "kept"}').union(
            make_response_df(2, '{"id": "old"}')
        ),
    )
    jobs.ingest_directory(
        warehouse,
        make_response_df(2, '{"id": "a"}', "7", '{"name": "no id"}', full_entry),
    )
    stored_df = warehouse.read(jobs.DIRECTORY)
    assert_rows(
        stored_df.select("network_id", "name", "latitude", "company", "extra.license"),
        [
            ("kept", None, None, None, None),
            ("a", "1.50", "0.00050", '["Ñu 😀"]', '{"free":true}'),
        ],
    )
    jobs.ingest_directory(warehouse, make_response_df(2))
    assert_rows(warehouse.read(jobs.DIRECTORY).select("network_id"), [("kept",)])
    assert warehouse.read(jobs.REQUEST_LOG).count() == 2
