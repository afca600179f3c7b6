"""Tests for versioned tables, CSV reports and the shared scratch directory."""

import csv
from types import SimpleNamespace

import pytest

from cartsift.errors import InputError
from cartsift.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    new_scratch_path,
    get_shared_folder,
)
from cartsift.sources.text import read_order_lines, write_csv
from cartsift.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, make_df, write_lines, read_output_lines


def test_table_commits_rows_and_progress_together(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="No table"):
        table.read()
    table.replace(spark.range(2), step=1, note="kept")
    table.append(spark.range(5, 6), step=2)
    reopened = VersionedTable(spark, str(tmp_path))
    assert reopened.progress == {"step": 2, "note": "kept"}
    assert_rows_equal(reopened.read(), [(0,), (1,), (5,)])


def test_writer_deletes_only_its_own_outdated_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert sorted(
        version_dir.name.split("-")[1] for version_dir in tmp_path.glob("version-*")
    ) == ["1", "4", "5"]
    assert_rows_equal(table.read(), [(4,)])


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    stale_writer = VersionedTable(spark, str(tmp_path))
    writer.replace(spark.range(1))
    with pytest.raises(OSError):
        stale_writer.replace(spark.range(9))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_write_csv_produces_single_sorted_standard_csv_file(spark, tmp_path):
    rows = [("2", ' say "hi", 茶 '), ("1", "plain")]
    write_csv(make_df(spark, rows, "rank string, text string"), str(tmp_path), ["rank"])
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert list(map(tuple, csv.reader(read_output_lines(tmp_path)))) == [
        ("rank", "text"),
        *sorted(rows),
    ]


def test_reads_shards_from_files_or_directories(spark, tmp_path):
    write_lines(tmp_path / "s7" / "s03", ["a", ""])
    write_lines(tmp_path / "s7" / "s12" / "part-0", ["b"])
    write_lines(tmp_path / "s7" / "s1.bak", ["ignored"])
    assert_rows_equal(
        read_order_lines(spark, f"{tmp_path}/s7/s{{}}", [3, 12]),
        [(3, "a"), (3, ""), (12, "b")],
    )
    error_cases = (
        ("s{}", None, "No manifest"),
        ("t{}", [3], "Missing order"),
        ("s*", [3], "in place of the number"),
    )
    for pattern, shards, expected_error in error_cases:
        with pytest.raises(InputError, match=expected_error):
            read_order_lines(spark, f"{tmp_path}/s7/{pattern}", shards)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert new_scratch_path(spark, "a").startswith(base_dir) and new_scratch_path(
        spark, "a"
    ) != new_scratch_path(spark, "a")
    assert checkpoint(spark.range(3)).count() == 3
    assert base_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(session)
