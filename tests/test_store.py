"""Tests for table publishing, scratch storage and the run log."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from seatledger.__main__ import main
from seatledger.operators.relational import create_local_table
from seatledger.run import Run, RunFailed, read_run_log
from seatledger.runtime import (
    run_concurrently,
    materialize,
    releasing_scratch,
    new_scratch_path,
)
from seatledger.sources.store import TableStore
from tests.rows import collect_by_key

SCHEMA = "part int, text string"


def test_draft_is_invisible_until_committed(spark, store):
    store.publish("t", create_local_table(spark, [(1, "old")], SCHEMA))
    draft = store.draft("t", store.read("t").selectExpr("part", "upper(text) AS text"))
    assert store.read("t").collect() == [(1, "old")]
    store.commit(draft)
    assert store.read("t").collect() == [(1, "OLD")]
    assert len(store.superseded("t")) == 1


def test_overwrite_replaces_only_written_or_emptied_partitions(spark, store):
    store.publish(
        "t",
        create_local_table(spark, [(part, "old") for part in (1, 2, 3, None)], SCHEMA),
        partition_by="part",
    )
    draft = store.draft(
        "t",
        create_local_table(spark, [(2, "new"), (4, "new")], SCHEMA),
        partition_by="part",
    )
    store.commit(store.overwriting_partitions(draft, emptied=["part=3"]))
    assert collect_by_key(store.read("t"), "part", "text") == {
        1: "old",
        2: "new",
        4: "new",
        None: "old",
    }
    assert [path.rsplit("/", 1)[1] for path in store.superseded("t")] == [
        "part=2",
        "part=3",
    ]


def test_latest_commit_is_current_version(spark, store):
    draft = store.draft("t", spark.range(1))
    for commit_no in range(20):
        store.commit(draft, {"number": commit_no})
        assert store.current("t").label == {"number": commit_no}


def test_empty_table_preserves_schema(spark, store):
    store.publish("t", create_local_table(spark, [], SCHEMA), partition_by="part")
    assert store.read("t").dtypes == [("part", "int"), ("text", "string")]


def test_namespaces_are_isolated(spark, store):
    TableStore(spark, store.folder.root, namespace="trial").publish("t", spark.range(1))
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_failed_step_fails_run_without_blocking_other_steps(store):
    with pytest.raises(RunFailed, match="first: ZeroDivisionError"), Run(
        "test", store
    ) as run:
        run.attempt("first", lambda: 1 // 0)
        run.attempt("second", lambda: 7)
    assert collect_by_key(read_run_log(store), "step", "status row_count") == {
        "first": ("failed", None),
        "second": ("ok", 7),
    }


def test_step_is_logged_before_run_ends(store):
    with Run("test", store) as run:
        run.attempt("first", lambda: 7)
        assert collect_by_key(read_run_log(store), "step", "row_count") == {"first": 7}
    assert store.folder.children("run_log") == [f"{run.run_id}.json"]


def test_removing_expired_folders_keeps_storage_bounded_and_recent_versions_readable(
    spark, store, capsys
):
    versions = []
    for row_count in range(6):
        store.publish("t", spark.range(row_count))
        versions.append(store.current("t"))
        main(["expired", "--store", store.folder.root])
        for path in capsys.readouterr().out.split():
            shutil.rmtree(path)
    assert len(store.folder.children("t")) == 3
    assert [store.scan(version).count() for version in versions[3:]] == [3, 4, 5]


def test_appends_are_compacted_when_max_folders_is_exceeded(spark, store):
    for row_id in range(4):
        store.commit(
            store.appending(
                store.draft("t", spark.range(row_id, row_id + 1)), max_folders=2
            )
        )
    assert len(store.current("t").folders) == 2 and sorted(
        row.id for row in store.read("t").collect()
    ) == [0, 1, 2, 3]


def test_compacting_small_appends_does_not_rewrite_large_folder(spark, store):
    store.append("t", spark.range(10, 100_000))
    [large_folder] = store.current("t").folders
    for row_id in range(6):
        store.commit(
            store.appending(
                store.draft("t", spark.range(row_id, row_id + 1)), max_folders=3
            )
        )
    assert (
        store.current("t").folders[0] == large_folder
        and len(store.current("t").folders) <= 3
    )
    assert store.read("t").distinct().count() == store.read("t").count() == 99_996


def test_only_scratch_files_created_within_scope_are_deleted(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_path = get_first_input_file(materialize(spark.range(3), "earlier"))
    with releasing_scratch(spark):
        scoped_paths = run_concurrently(
            spark,
            lambda label: get_first_input_file(materialize(spark.range(3), label)),
            ["a", "b"],
        )
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
