"""Tests for the transactional table store and scratch storage."""

from random import Random
from types import SimpleNamespace

import pytest

from laneledger.operators.tables import create_literal_df
from laneledger.session import CHECKPOINT_SETTING
from laneledger.sources import store as store_module
from laneledger.sources.scratch import materialize, create_scratch_folder
from laneledger.sources.store import TOMBSTONE_COLUMN
from tests.comparing import collect_by_key, collect_rows


def test_writes_are_isolated_until_commit(spark, store):
    with store.transaction() as tx:
        tx.replace("a", spark.range(2))
        tx.append("a", spark.range(3))
        tx.notes["state"] = "done"
        assert tx.read("a").count() == 5
        assert "a" not in store.snapshot()

    assert store.read("a").count() == 5
    assert store.snapshot().notes == {"state": "done"}


def test_failed_write_rolls_back_transaction(spark, store):
    with store.transaction() as tx:
        tx.replace("a", spark.range(2))

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.transaction() as tx:
        tx.replace("a", spark.range(7))
        tx.replace("b", spark.range(100).selectExpr("1 / (id - 99) AS x"))

    assert list(store.snapshot()) == ["a"]
    assert store.read("a").count() == 2


def test_snapshot_is_unaffected_by_later_replace(spark, store):
    with store.transaction() as tx:
        tx.replace("a", spark.range(2))
    old_snapshot = store.snapshot()
    with store.transaction() as tx:
        tx.replace("a", tx.read("a").filter("id > 0"))

    assert (old_snapshot.read("a").count(), store.read("a").count()) == (2, 1)
    assert store.unused_folders() == old_snapshot.folders("a")


def test_concurrent_write_conflict_rejects_later_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_tx:
        slow_tx.notes["writer"] = "slow"
        with store.transaction() as fast_tx:
            fast_tx.notes["writer"] = "fast"

    assert store.snapshot().notes == {"writer": "fast"}


def test_snapshot_reads_latest_commit(store):
    for commit_count in range(1, 20):
        with store.transaction() as tx:
            tx.notes["count"] = tx.notes.get("count", 0) + 1
        assert store.snapshot().notes == {"count": commit_count}


def test_upsert_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="has the columns"), store.transaction() as tx:
        tx.replace("a", spark.range(1))
        tx.upsert("a", spark.range(1).selectExpr("string(id) AS id"), ["id"])


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="nothing_here"):
        store.read("nothing_here")


@pytest.mark.parametrize("initial_rows", [5, 20_000])
def test_upserts_match_reference_dict_across_compactions(
    spark, store, monkeypatch, initial_rows
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    rng, expected = Random(0), {}
    batches = [[(key, key, False) for key in range(initial_rows)]] + [
        [(key, -batch_id, rng.random() < 0.4) for key in rng.sample(range(-4, 6), 5)]
        for batch_id in range(6)
    ]
    for batch in batches:
        batch_df = create_literal_df(
            spark, batch, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
        )
        with store.transaction() as tx:
            tx.upsert("t", batch_df, ["key"])
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in batch
        }

    assert collect_by_key(store.read("t"), "key", "value") == {
        key: value for key, value in expected.items() if value is not None
    }
    assert len(store.snapshot().folders("t")) <= 3


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)

    with store.transaction() as tx:
        for row_id in range(7):
            tx.append("t", spark.range(row_id, row_id + 1))

    assert sorted(collect_rows(store.read("t"))) == [(row_id,) for row_id in range(7)]
    assert len(store.snapshot().folders("t")) <= 3


def test_materialize_writes_to_session_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_SETTING: str(tmp_path)})

    materialized_df = materialize(spark.range(1))

    assert collect_rows(materialized_df) == [(0,)]
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})

    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(session, "rows")
