"""Tests for reading landing folders with many files."""

import pytest

from cupel.sources.files import read_landing_folder
from tests.costs import measured
from tests.helpers import assert_rows


def drop(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_task_count_does_not_grow_with_subfolder_count(spark, tmp_path):
    task_counts = []
    for count in (40, 400):
        files = {f"{number}/ventas.csv": b"id\n%d" % number for number in range(count)}
        folder = drop(tmp_path / str(count), files)
        with measured(spark) as metrics:
            rows = read_landing_folder(spark, folder).collect()
        assert sorted(row.content for row in rows) == sorted(files.values())
        task_counts.append(metrics.tasks)
    assert 0 < task_counts[1] <= task_counts[0]


@pytest.mark.parametrize(("pattern", "count"), [("*", 5), ("*.csv", 4)])
def test_file_ids_are_stable_across_listing_methods(spark, tmp_path, pattern, count):
    names = ["ds=2025-01-04/a/año 100%.csv", "_k=v/b.csv", "c.csv.gz"]
    names += [".d.csv", "_e.csv", "_f/g.csv", "h.csv._COPYING_"]
    files = {name: name.encode() for name in names} | {
        "empty.csv": b"",
        "big.csv": b"1" * 9**7 * 2,
    }
    folder = drop(tmp_path / "buzón + 5%20", files)
    hadoop_listing_df = read_landing_folder(spark, folder, pattern=f"{{{pattern}}}")
    assert hadoop_listing_df.count() == count
    assert_rows(read_landing_folder(spark, folder, pattern=pattern), hadoop_listing_df)
    assert read_landing_folder(
        spark, folder, pattern=pattern, processed=hadoop_listing_df
    ).isEmpty()
