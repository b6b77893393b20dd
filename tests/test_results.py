"""Test publishing to result folders and the lifecycle of intermediate tables."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgermill.sources import results as results_module
from ledgermill.sources.scratch import materialize, scratch_scope, get_shared_dir
from tests.support import collect_sorted_rows


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_append_adds_rows_and_replace_overwrites(spark, results):
    for value in "ab":
        with results.publish() as run:
            run.append("log", table(spark, (1, value)), ["key"])
            run.replace("latest", table(spark, (1, value)))
    with results.publish() as run:
        run.replace("empty", table(spark), ["key"])
    assert collect_sorted_rows(results.read("log")) == [(1, "a"), (1, "b")]
    assert collect_sorted_rows(results.read("latest")) == [(1, "b")]
    assert results.read("empty").columns == ["key", "value"]


def test_compaction_preserves_table_contents(spark, results, monkeypatch):
    monkeypatch.setattr(results_module, "PIECES_PER_MERGE", 2)
    rng, current, log = Random(5), [], []
    for batch_id in range(9):
        rows = [(rng.randrange(6), f"{batch_id}{letter}") for letter in "abc"]
        deleted_key = rng.randrange(6)
        with results.publish() as run:
            run.update(
                "current",
                table(spark, *rows),
                ["key"],
                table(spark, (deleted_key, None)),
            )
            run.append("log", table(spark, *rows))
            assert (
                collect_sorted_rows(run.written("current"))
                == collect_sorted_rows(run.written("log"))
                == sorted(rows)
            )
        current = [
            row for row in current if row[0] not in {deleted_key, *dict(rows)}
        ] + rows
        log += rows
        assert collect_sorted_rows(results.read("current")) == sorted(current)
    assert collect_sorted_rows(results.read("log")) == sorted(log)
    assert len(results.locations("current")) == len(results.locations("log")) == 2
    filtered = results.read(
        "current", only=table(spark, (0, ""), (1, ""), (2, "")).select("key")
    )
    assert collect_sorted_rows(filtered) == sorted(
        row for row in current if row[0] <= 2
    )


@pytest.mark.parametrize(("largest_merge", "pieces_left"), [(10**6, 2), (0, 3)])
def test_compaction_merges_only_completed_appends_within_size_limit(
    spark, results, monkeypatch, largest_merge, pieces_left
):
    monkeypatch.setattr(results_module, "PIECES_PER_MERGE", 2)
    monkeypatch.setattr(results_module, "LARGEST_MERGE_BYTES", largest_merge)
    with results.publish() as run:
        for key in range(3):
            run.append("log", table(spark, (key, "a")))
    assert collect_sorted_rows(results.read("log"), "key") == [(0,), (1,), (2,)]
    assert len(results.locations("log")) == pieces_left


def test_append_rejects_schema_mismatch(spark, results):
    with results.publish() as run:
        run.append("t", table(spark, (1, "a")))
    with pytest.raises(
        ValueError, match="another job's table"
    ), results.publish() as run:
        run.append("t", spark.range(1))


def test_publish_is_atomic_when_one_table_fails(spark, results):
    with pytest.raises(Exception, match="broken"), results.publish() as run:
        run.replace("good", table(spark, (1, "a")))
        run.replace("bad", spark.range(1).select(F.raise_error("broken").cast("int")))
    with pytest.raises(FileNotFoundError, match="no table good"):
        results.read("good")


def test_later_commit_of_concurrent_runs_is_rejected(spark, results):
    with pytest.raises(FileExistsError), results.publish() as slower_run:
        slower_run.replace("t", table(spark, (1, "slower")))
        with results.publish() as faster_run:
            faster_run.replace("t", table(spark, (1, "faster")))
    assert collect_sorted_rows(results.read("t")) == [(1, "faster")]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner = get_first_input_file(materialize(spark.range(3)))
        assert (
            inner.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and inner.exists()
        )
    assert outer.exists() and not inner.exists()


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:/shared/"}
    configured_session = SimpleNamespace(conf=conf, sparkContext=context)
    assert get_shared_dir(configured_session) == "hdfs:/shared"
