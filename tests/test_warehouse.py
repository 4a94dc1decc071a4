from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cupel.paths import StoragePath
from cupel.scratch import SHARED_DIR_CONFIG_KEY, get_shared_dir, stage
from cupel.sources.files import read_csv_seed
from cupel.warehouse import (
    Partitions,
    Replacement,
    SchemaConflict,
    Table,
    Warehouse,
    insert_new,
    replace_matching,
    upsert,
    with_lineage,
)
from tests.helpers import assert_rows

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
PARTITIONED_TABLE = Table("silver.readings", ("id", "ds"), ("ds",))
UNPARTITIONED_TABLE = Table("silver.readings", ("id", "ds"))
EXISTING_ROWS = [(1, MONDAY, 10), (2, MONDAY, 20), (1, TUESDAY, 30), (None, None, 40)]
parametrize_layouts = pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["by day", "flat"]
)


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "id int, ds date, value int")


def list_partition_files(warehouse, table, partition="*") -> set[Path]:
    return set(Path(warehouse.location(table)).glob(f"{partition}/*.parquet"))


@parametrize_layouts
def test_replace_overwrites_all_existing_rows(warehouse, frame, table):
    assert warehouse.replace(table, frame(EXISTING_ROWS)) == 4
    assert (
        warehouse.replace(table, warehouse.read(table).filter("value = 30").drop("id"))
        == 1
    )
    assert_rows(warehouse.read(table), [(TUESDAY, 30)])
    warehouse.replace(table, frame([]))
    assert warehouse.exists(table) and not warehouse.has_rows(table)
    assert_rows(warehouse.read(table), [])


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(warehouse, frame, table):
    warehouse.replace(table, frame(EXISTING_ROWS))
    failing_expr = F.when(F.col("value") == 30, F.raise_error("stop")).otherwise(0)
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(table, frame(EXISTING_ROWS).withColumn("value", failing_expr))
    assert_rows(warehouse.read(table), EXISTING_ROWS)


@parametrize_layouts
def test_interrupted_commit_is_recovered_on_next_run(
    spark, warehouse, frame, table, monkeypatch
):
    warehouse.replace(table, frame(EXISTING_ROWS))
    original_write = Warehouse._write

    def fail_after_deleting_old_files(self, table, df, mode):
        if mode == "overwrite":
            self._overwrite_with_nothing(
                table, [str(MONDAY) if table.partition_by else "all"]
            )
            raise InterruptedError
        original_write(self, table, df, mode)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_write", fail_after_deleting_old_files)
        upsert(warehouse, table, frame([(3, MONDAY, 50)]))
    restarted = Warehouse(spark, warehouse.root)
    upsert(restarted, table, frame([(4, MONDAY, 60)]))
    assert_rows(
        restarted.read(table), [*EXISTING_ROWS, (3, MONDAY, 50), (4, MONDAY, 60)]
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2, 3])
def test_multi_table_replace_stays_consistent_when_interrupted(
    spark, warehouse, frame, monkeypatch, moves_before_the_stop
):
    valid_table = PARTITIONED_TABLE
    quarantine_table = Table("silver.quarantine", partition_by=("ds",))
    monday_rows = EXISTING_ROWS[:1]
    tuesday_rows = EXISTING_ROWS[2:3]
    warehouse.replace_together(
        Replacement(valid_table, frame(monday_rows)),
        Replacement(quarantine_table, frame(tuesday_rows)),
    )
    assert list(Path(warehouse.root, "pending-changes").iterdir()) == []
    original_move = StoragePath.move_to
    allowed_moves = iter(range(moves_before_the_stop))

    def move_or_fail(self, destination):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(self, destination)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        warehouse.replace_together(
            Replacement.whole(valid_table, frame(tuesday_rows)),
            Replacement.whole(quarantine_table, frame(monday_rows)),
        )
    restarted = Warehouse(spark, warehouse.root)
    assert_rows(
        restarted.read(quarantine_table),
        monday_rows if moves_before_the_stop else tuesday_rows,
    )
    assert_rows(
        restarted.read(valid_table),
        tuesday_rows if moves_before_the_stop else monday_rows,
    )


def test_orphaned_files_from_crashed_append_are_not_committed(warehouse, frame):
    warehouse.append(PARTITIONED_TABLE, frame(EXISTING_ROWS[:1]))
    (data_file,) = list_partition_files(warehouse, PARTITIONED_TABLE)
    task_dir = Path(
        warehouse.location(PARTITIONED_TABLE),
        "_temporary/0/task_1_0001_m_000000",
        f"ds={MONDAY}",
    )
    task_dir.mkdir(parents=True)
    (task_dir / "part-crashed.parquet").write_bytes(data_file.read_bytes())
    warehouse.append(PARTITIONED_TABLE, frame(EXISTING_ROWS[1:]))
    assert_rows(warehouse.read(PARTITIONED_TABLE), EXISTING_ROWS)


def test_storage_path_cannot_remove_directory_it_did_not_create(spark, tmp_path):
    with pytest.raises(PermissionError):
        StoragePath(spark, str(tmp_path)).remove_created_folder()
    assert tmp_path.exists()


def test_replace_partitions_leaves_other_partitions_unchanged(warehouse, frame):
    warehouse.replace(PARTITIONED_TABLE, frame(EXISTING_ROWS))
    tuesday_files = list_partition_files(warehouse, PARTITIONED_TABLE, f"ds={TUESDAY}")
    warehouse.replace_partitions(
        PARTITIONED_TABLE, frame([(3, MONDAY, 50)]), F.col("ds").isNull()
    )
    assert_rows(warehouse.read(PARTITIONED_TABLE), [(3, MONDAY, 50), (1, TUESDAY, 30)])
    assert (
        tuesday_files
        and list_partition_files(warehouse, PARTITIONED_TABLE, f"ds={TUESDAY}")
        == tuesday_files
    )


def test_partition_values_support_special_characters(spark, warehouse):
    table = Table("silver.odd", partition_by=("name", "at"))
    timestamp = datetime(2025, 1, 6, 1, 2, 3, 450)
    rows = [
        (1, name, timestamp) for name in ("a/b", "../c", "50% + x=y", "007", "ñ'{}")
    ]
    warehouse.replace(
        table, spark.createDataFrame(rows, "n int, name string, at timestamp_ntz")
    )
    assert_rows(warehouse.partitions(table), [row[1:] for row in rows])
    assert_rows(warehouse.read(table, F.col("name") != "a/b"), rows[1:])
    warehouse.replace(table, warehouse.read(table).filter("name = '007'"))
    assert_rows(warehouse.read(table), [(1, "007", timestamp)])


def test_partition_paths_match_spark_output(spark, warehouse):
    table = Table("silver.odd", partition_by=("name", "at"))
    ascii_chunks = [
        "".join(map(chr, range(start, start + 21))) for start in range(1, 127, 21)
    ]
    names = [*ascii_chunks, "\x7f", "ñ 😀", "", None]
    rows = [
        (1, name, datetime(2025, 1, 6, 1, 2, 3, 450 * (name == "ñ 😀")))
        for name in names
    ]
    rows = spark.createDataFrame(rows, "n int, name string, at timestamp_ntz")
    warehouse.append(table, rows)
    root = Path(warehouse.location(table))
    written_paths = {
        folder.relative_to(root).as_posix() for folder in root.glob("name=*/at=*")
    }
    assert Partitions.of(table, rows).folders == written_paths
    assert warehouse.read(table, Partitions.of(table, rows)).count() == len(names)


def test_key_based_writes_do_not_list_target_partitions(warehouse, frame, monkeypatch):
    warehouse.append(PARTITIONED_TABLE, frame(EXISTING_ROWS))
    original_partition_folders = Warehouse._partition_folders

    def list_staged_partitions_only(self, table):
        assert self.root != warehouse.root
        return original_partition_folders(self, table)

    monkeypatch.setattr(Warehouse, "_partition_folders", list_staged_partitions_only)
    wednesday = date(2025, 1, 8)
    insert_new(warehouse, PARTITIONED_TABLE, frame([(1, MONDAY, 11), (3, MONDAY, 50)]))
    upsert(warehouse, PARTITIONED_TABLE, frame([(2, MONDAY, 21), (1, wednesday, 60)]))
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        frame([]),
        Partitions.of(PARTITIONED_TABLE, frame(EXISTING_ROWS[2:])),
    )
    expected = [(1, MONDAY, 10), (2, MONDAY, 21), (3, MONDAY, 50), (1, wednesday, 60)]
    assert_rows(warehouse.read(PARTITIONED_TABLE), expected)


@pytest.mark.parametrize(("days", "shuffled"), [(1, False), (9, True)])
def test_write_rebalances_only_when_batch_spans_many_partitions(
    warehouse, frame, monkeypatch, days, shuffled
):
    warehouse.append(PARTITIONED_TABLE, frame(EXISTING_ROWS))
    original_write, plans = Warehouse._write, []

    def capture_plan_and_write(self, table, df, mode):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_write(self, table, df, mode)

    monkeypatch.setattr(Warehouse, "_write", capture_plan_and_write)
    batch = [(7, date(2025, 1, 6 + day), day) for day in range(days)]
    assert insert_new(warehouse, PARTITIONED_TABLE, frame(batch)) == days
    assert ["RebalancePartitions" in plan for plan in plans] == [shuffled]


def test_schema_evolution_only_adds_columns(warehouse, frame):
    warehouse.append(PARTITIONED_TABLE, frame(EXISTING_ROWS[:1]))
    warehouse.append(
        PARTITIONED_TABLE,
        frame(EXISTING_ROWS[1:2]).drop("value").withColumn("note", F.lit("new")),
    )
    assert_rows(
        warehouse.read(PARTITIONED_TABLE),
        [(1, MONDAY, 10, None), (2, MONDAY, None, "new")],
    )
    with pytest.raises(SchemaConflict, match="value is int"):
        warehouse.append(
            PARTITIONED_TABLE, frame(EXISTING_ROWS).withColumn("value", F.lit("text"))
        )
    with pytest.raises(SchemaConflict, match="partitioned"):
        warehouse.replace(UNPARTITIONED_TABLE, frame(EXISTING_ROWS))


def test_non_table_directory_is_not_overwritten(warehouse, frame):
    unrelated_file = Path(warehouse.location(UNPARTITIONED_TABLE)) / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.replace(UNPARTITIONED_TABLE, frame(EXISTING_ROWS))
    assert unrelated_file.read_text() == "keep"
    with pytest.raises(ValueError):
        Table("silver../../elsewhere")


@parametrize_layouts
def test_insert_new_skips_existing_keys(warehouse, frame, table):
    warehouse.append(table, frame(EXISTING_ROWS))
    batch_df = frame([(1, MONDAY, 11), (3, MONDAY, 50), (None, None, 41)])
    assert [insert_new(warehouse, table, batch_df) for _ in range(2)] == [1, 0]
    assert_rows(warehouse.read(table), [*EXISTING_ROWS, (3, MONDAY, 50)])


@parametrize_layouts
def test_upsert_overwrites_entire_matching_row(warehouse, frame, table):
    for batch in (EXISTING_ROWS, [(1, MONDAY, None), (3, TUESDAY, 50)]):
        upsert(warehouse, table, frame(batch))
    assert_rows(
        warehouse.read(table), [(1, MONDAY, None), *EXISTING_ROWS[1:], (3, TUESDAY, 50)]
    )


@parametrize_layouts
def test_upsert_with_ordering_keeps_newer_row(warehouse, frame, table):
    for batch in (EXISTING_ROWS, [(1, MONDAY, 5), (2, MONDAY, 25)]):
        upsert(warehouse, table, frame(batch), prefer=[F.desc("value")])
    assert_rows(
        warehouse.read(table), [(1, MONDAY, 10), (2, MONDAY, 25), *EXISTING_ROWS[2:]]
    )


@parametrize_layouts
def test_matching_rows_are_replaced_in_every_partition(warehouse, frame, table):
    batch = [(1, MONDAY, 1), (1, MONDAY, 1)]
    for rows in (EXISTING_ROWS, batch, batch, [(9, TUESDAY, 9)]):
        replace_matching(warehouse, table, frame(rows), ["id"])
    assert_rows(
        warehouse.read(table),
        [*batch, EXISTING_ROWS[1], EXISTING_ROWS[3], (9, TUESDAY, 9)],
    )


def test_new_session_discovers_existing_tables(spark, warehouse, frame):
    warehouse.replace(PARTITIONED_TABLE, frame(EXISTING_ROWS))
    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert reopened.tables() == reopened.tables("silver") == [PARTITIONED_TABLE]
    assert reopened.tables("gold") == []
    assert reopened.read(PARTITIONED_TABLE).dtypes == frame([]).dtypes
    assert reopened.read_if_exists(Table("gold.absent")) is None


def test_sql_binds_parameters_as_values(warehouse, frame):
    warehouse.replace(PARTITIONED_TABLE, frame(EXISTING_ROWS))
    result_df = warehouse.sql(
        "SELECT value, :note, '{}' FROM {silver.readings} "
        "WHERE array_contains(:ids, id) AND ds = :day",
        ids=[2, 7],
        day=MONDAY,
        note="' OR 1 = 1 --",
    )
    assert_rows(result_df, [(20, "' OR 1 = 1 --", "{}")])


def test_with_lineage_uses_provided_timestamp(frame):
    timestamp = datetime(2025, 1, 6, 3)
    result_df = with_lineage(
        frame(EXISTING_ROWS[:1]), "bronze.readings", "1.0", timestamp
    )
    assert_rows(result_df, [(*EXISTING_ROWS[0], timestamp, "bronze.readings", "1.0")])


def test_csv_table_has_header_and_round_trips_special_strings(spark, warehouse):
    table = Table("silver.lookup", file_format="csv")
    texts = [
        None,
        "",
        "  padded ",
        'a "b", c',
        "two\nlines",
        "ñ\\",
        "#hash",
        "\t",
        r"\N",
        r"\\N",
    ]
    rows = [(text, index / 7) for index, text in enumerate(texts)]
    for batch in (rows[:2], [], rows):
        warehouse.replace(
            table, spark.createDataFrame(batch, "name string, share double")
        )
        assert_rows(warehouse.read(Table(table.name)), batch)
    files = Path(warehouse.location(table)).glob("*/*.csv")
    assert {file.read_text().splitlines()[0] for file in files} == {"name,share"}


def test_read_csv_seed_validates_header_against_schema(spark, tmp_path):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text('id,name\n1,"a, b"\n')
    assert_rows(
        read_csv_seed(spark, str(seed_path), "id int, name string"), [(1, "a, b")]
    )
    with pytest.raises(Exception, match="header"):
        read_csv_seed(spark, str(seed_path), "name string, id string").collect()


def test_stage_writes_to_configured_shared_dir(spark):
    staged_files = stage(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged_files and all(
        urlparse(shared_dir).path in file for file in staged_files
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
