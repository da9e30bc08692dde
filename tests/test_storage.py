"""Tests that table writes are atomic, regardless of when a job is interrupted."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import make_df
from tests.stopping import SimulatedCrash, crash_before_commit
from tillhouse.errors import ConfigurationError
from tillhouse.sources import months, storage
from tillhouse.sources.months import MonthlyTable

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_uncommitted_table_is_unreadable_and_overwritten_on_retry(spark, tmp_path):
    path = f"{tmp_path}/table"
    with crash_before_commit(path):
        storage.write_table(spark.range(5), path)
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, path)
    storage.write_table(spark.range(2), path)
    assert collect_sorted_rows(storage.read_table(spark, path)) == [(0,), (1,)]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    storage.write_table(
        make_df(spark, "a int, b date", []), f"{tmp_path}/table", partition_by=["b"]
    )
    assert storage.read_table(spark, f"{tmp_path}/table").dtypes == [
        ("a", "int"),
        ("b", "date"),
    ]


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = storage.materialise(spark.range(1), "outside")
    with storage.scratch_scope(spark):
        scoped_files = storage.materialise(spark.range(1), "inside").inputFiles()
    assert scoped_files and not any(
        storage.exists(spark, file) for file in scoped_files
    )
    assert collect_sorted_rows(outer_df) == [(0,)]


def test_scratch_root_requires_a_shared_directory_on_a_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.get_scratch_root(cluster_session)


@pytest.fixture
def three_months(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(
        make_df(
            spark,
            "sale_date date, v string",
            [(month, "old") for month in (JANUARY, FEBRUARY, MARCH)],
        )
    )
    return table


def replace_february_and_empty_march(table):
    replacement_df = make_df(
        table.spark,
        "sale_date date, v string",
        [(JANUARY, "ignored"), (FEBRUARY, "new")],
    )
    table.replace_months([FEBRUARY, MARCH], replacement_df)


def test_replace_months_overwrites_only_specified_partitions(three_months):
    january_dir = Path(three_months.path, f"sale_month={JANUARY}")
    files = set(january_dir.iterdir())
    replace_february_and_empty_march(three_months)
    assert collect_sorted_rows(three_months.read()) == [
        (JANUARY, "old", JANUARY),
        (FEBRUARY, "new", FEBRUARY),
    ]
    assert set(january_dir.iterdir()) == files


def test_replace_months_is_atomic_when_interrupted(three_months):
    with crash_before_commit("pending/months"):
        replace_february_and_empty_march(three_months)
    assert collect_sorted_rows(three_months.read().select("v")) == [("old",)] * 3

    with mock.patch.object(
        months, "read_table", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        replace_february_and_empty_march(three_months)
    assert collect_sorted_rows(three_months.read().select("sale_date", "v")) == [
        (JANUARY, "old"),
        (FEBRUARY, "new"),
    ]
