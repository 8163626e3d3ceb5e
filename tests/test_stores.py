"""Tests for stores and scratch space under crashes and retries."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chartverse.scratch import CHECKPOINT_DIR, materialize, new_folder, shared_folder
from chartverse.session import MAX_BROADCAST_BYTES, build_session
from chartverse.sources.stores import (
    AppendTable,
    Progress,
    UpsertTable,
    latest_row_resolver,
)
from chartverse.sources.tables import read_table, small_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    settings,
    stopped_before,
)

SCHEMA = "key int, value string"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.append(small_table(spark, [(1, "a")], SCHEMA))
    with stopped_before("batch=1/"):
        table.append(small_table(spark, [(2, "lost")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a")])
    table.append(small_table(spark, [(2, "b")], SCHEMA))
    table.append(small_table(spark, [(2, "replayed")], SCHEMA), batch_id=1)
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_merge_writes_incrementally_until_compaction_threshold(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], latest_row_resolver("key")
    )
    expected = {}

    def merge(keys, value: str) -> None:
        table.merge(small_table(spark, [(key, value) for key in keys], SCHEMA))
        expected.update(dict.fromkeys(keys, value))

    merge(range(50), "old")
    initial_files = data_files(tmp_path)
    with stopped_before("batch=1/"):
        merge([1, 2], "lost")
    for keys, value in (([7], "new"), ([], "none"), ([7, 50], "newer")):
        merge(keys, value)
    assert_same_rows(table.read(), expected.items())
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_same_rows(table.read(), expected.items())
    assert initial_files < data_files(tmp_path)
    assert (
        spark.read.parquet(*map(str, data_files(tmp_path) - initial_files)).count()
        == 1 + 2 + 2
    )
    assert not [folder for folder in table.superseded_folders() if "batch=0" in folder]

    merge(range(20, 60), "latest")
    assert_same_rows(table.read(), expected.items())
    assert all("batch=4/folded" in file for file in table.read().inputFiles())
    assert len(table.superseded_folders()) == 6


def test_progress_retries_failed_steps_and_skips_completed_steps(spark, tmp_path):
    def crash():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        Progress(spark, str(tmp_path)).once("step", crash)
    assert Progress(spark, str(tmp_path)).once("step", lambda: [0.1, "é"]) == [0.1, "é"]
    assert Progress(spark, str(tmp_path)).once("step", crash) == [0.1, "é"]


def test_resume_rejects_changed_settings(spark, tmp_path):
    progress = Progress(spark, str(tmp_path))
    for _ in range(2):
        progress.require_same(input="here", sizes=(1, 2))
    with pytest.raises(ValueError, match="'input': 'here'"):
        progress.require_same(input="there", sizes=(1, 2))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(new_folder(spark, "job")).parent == checkpoint_dir
    assert new_folder(spark, "job") != new_folder(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_defaults_preserve_overrides_and_reads_do_not_set_config(
    spark, sample_dir
):
    key = "spark.sql.files.openCostInBytes"
    with settings(spark, {key: "9m"}):
        assert build_session().conf.get(key) == "9m"
    spark.conf.unset(key)
    read_table(spark, sample_dir, "prompts")
    assert spark.conf.get(key, None) is None
    assert build_session().conf.get(key) == "128k"
