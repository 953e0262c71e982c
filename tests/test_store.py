"""Tests for the store's atomic commits, partition pruning and cleanup of files it owns."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotelake.functions.clock import before, whole_day
from quotelake.plans import setup
from quotelake.queries.inputs import read_table, create_working_store
from quotelake.session import run_concurrently
from quotelake.sources import scratch
from quotelake.sources.layout import ANY_DAY, Folder
from quotelake.sources.schemas import ASSETS, CORE_TABLES, PRICE_HISTORY, TICKS
from quotelake.sources.store import ConcurrentModificationError, Store
from tests.helpers import (
    SimulatedCrash,
    asset,
    read_files_recursively,
    populate_store,
    create_df,
    write_landing_file,
    collect_as_dict,
    price,
    collect_sorted_rows,
)

PRICES = [
    price(1, "a", "2025-03-01 10:00", 1),
    price(2, "a", "2025-03-02 10:00", 2),
    price(3, "a", "2025-03-02 20:00", 3),
    price(4, "a", "2025-03-03 00:00", 4),
    price(5, "a", None, 5),
]


def ids(df) -> list:
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(ASSETS).dtypes == list(ASSETS.stored_columns.items())
    assert store.read(ASSETS).isEmpty()


def test_transaction_is_atomic_and_isolated(spark, store):
    populate_store(store, {ASSETS: [asset("old")]})
    original_df = store.read(ASSETS)

    def stage_changes(txn):
        txn.overwrite(ASSETS, create_df(spark, ASSETS, [asset("new")]))
        txn.append(PRICE_HISTORY, create_df(spark, PRICE_HISTORY, PRICES))
        assert ids(txn.read(ASSETS)) == ["new"]
        assert (ids(store.read(ASSETS)), ids(store.read(PRICE_HISTORY))) == (
            ["old"],
            [],
        )

    with pytest.raises(SimulatedCrash), store.transaction() as txn:
        stage_changes(txn)
        raise SimulatedCrash
    with store.transaction() as txn:
        stage_changes(txn)
    reopened_store = Store(spark, store.root)
    assert ids(reopened_store.read(ASSETS)) == ["new"]
    assert ids(reopened_store.read(PRICE_HISTORY)) == [1, 2, 3, 4, 5]
    assert ids(original_df) == ["old"]


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    with store.transaction() as slow_txn:
        slow_txn.overwrite(ASSETS, create_df(spark, ASSETS, [asset("slow")]))
        populate_store(store, {PRICE_HISTORY: PRICES})
    assert (store.read(ASSETS).count(), store.read(PRICE_HISTORY).count()) == (1, 5)


def test_retention_does_not_conflict_with_append_to_other_partitions(spark, store):
    populate_store(store, {PRICE_HISTORY: PRICES})
    new_df = create_df(spark, PRICE_HISTORY, [price(6, "a", "2025-03-03", 6)])
    with store.transaction() as retention_txn:
        retention_txn.delete(PRICE_HISTORY, before(datetime(2025, 3, 2, 20)))
        with store.transaction() as load_txn:
            load_txn.append(PRICE_HISTORY, new_df)
    assert ids(store.read(PRICE_HISTORY)) == [3, 4, 5, 6]


def test_concurrent_updates_to_same_partition_or_mark_conflict(spark, store):
    def replace_partition(txn):
        df = create_df(spark, PRICE_HISTORY, PRICES[:1])
        txn.replace(PRICE_HISTORY, whole_day(date(2025, 3, 1)), df)

    for apply_change in (replace_partition, lambda txn: txn.marks.update(last_id=7)):
        with pytest.raises(
            ConcurrentModificationError
        ), store.transaction() as slow_txn:
            apply_change(slow_txn)
            with store.transaction() as fast_txn:
                apply_change(fast_txn)
    assert ids(store.read(PRICE_HISTORY)) == [1]


def test_concurrent_overwrite_of_same_table_rejects_second_commit(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as slow_txn:
        slow_txn.overwrite(ASSETS, create_df(spark, ASSETS, [asset("slow")]))
        populate_store(store, {ASSETS: [asset("quick")]})
    assert ids(store.read(ASSETS)) == ["quick"]


def test_time_range_read_prunes_partitions(store):
    populate_store(store, {PRICE_HISTORY: PRICES})
    day_df = store.read(PRICE_HISTORY, whole_day(date(2025, 3, 2)))
    assert ids(day_df) == [2, 3]
    assert {Path(uri).parent.name for uri in day_df.inputFiles()} == {
        "_day=2025-03-02",
        "_day=any",
    }


def test_delete_rewrites_only_boundary_partition_and_keeps_files(store, tmp_path):
    populate_store(store, {PRICE_HISTORY: PRICES})
    original_files = read_files_recursively(tmp_path)
    folders = {folder.day: folder for folder in store.snapshot().folders(PRICE_HISTORY)}
    with store.transaction() as txn:
        txn.delete(PRICE_HISTORY, before(datetime(2025, 3, 2, 20)))
    assert ids(store.read(PRICE_HISTORY)) == [3, 4, 5]
    assert original_files.items() <= read_files_recursively(tmp_path).items()
    assert store.superseded_folders() == [
        folders["2025-03-01"].path,
        folders["2025-03-02"].path,
    ]


def test_reclaim_respects_grace_period_and_skips_folders_from_other_runs(spark, store):
    populate_store(Store(spark, store.root), {ASSETS: [asset("from an earlier run")]})
    (other_run_folder,) = store.snapshot().folders(ASSETS)
    populate_store(store, {ASSETS: [asset("replaced")]})
    (owned_folder,) = store.snapshot().folders(ASSETS)
    populate_store(store, {ASSETS: [asset("current")]})
    assert store.reclaim(timedelta(hours=1)) == []
    assert store.reclaim() == [owned_folder.path]
    assert store.superseded_folders() == [other_run_folder.path]
    assert ids(store.read(ASSETS)) == ["current"]
    with pytest.raises(PermissionError):
        store.files.remove_own(other_run_folder.path)


def test_upsert_replaces_by_key_and_preserves_other_partitions(spark, store):
    populate_store(store, {PRICE_HISTORY: PRICES})
    first_partition = store.snapshot().folders(PRICE_HISTORY)[0]
    rows = [price(2, "a", "2025-03-02 10:00", 20), price(6, "a", "2025-03-04 10:00", 6)]
    with store.transaction() as txn:
        txn.upsert(PRICE_HISTORY, create_df(spark, PRICE_HISTORY, rows), ["id"])
    prices = collect_as_dict(store.read(PRICE_HISTORY), "id", "price_usd")
    assert prices == {1: 1, 2: 20, 3: 3, 4: 4, 5: 5, 6: 6}
    assert first_partition in store.snapshot().folders(PRICE_HISTORY)


def test_delete_preserves_attached_files_and_partitions_remaining_rows_by_date(
    store, tmp_path
):
    days = ["2025-03-02", "2025-03-03"]
    export_dir = write_landing_file(tmp_path / "export", PRICE_HISTORY, PRICES)
    original_files = read_files_recursively(Path(export_dir))
    with store.transaction() as txn:
        txn.attach(PRICE_HISTORY, [Folder(Path(export_dir).as_uri())])
        txn.delete(PRICE_HISTORY, whole_day(date(2025, 3, 1)))
    assert ids(store.read(PRICE_HISTORY)) == [2, 3, 4, 5]
    assert [folder.day for folder in store.snapshot().folders(PRICE_HISTORY)] == [
        *days,
        ANY_DAY,
    ]
    assert read_files_recursively(Path(export_dir)) == original_files


def test_append_rejects_missing_schema_column(spark, store):
    with pytest.raises(ValueError, match="price_usd"), store.transaction() as txn:
        txn.append(
            PRICE_HISTORY, create_df(spark, PRICE_HISTORY, PRICES).drop("price_usd")
        )


def test_snapshot_returns_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.marks["count"] = txn.marks.get("count", 0) + 1
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"count": version},
        )


def test_concurrent_commits_do_not_lose_updates(spark, store):
    def commit_updates(key: str) -> None:
        for count in range(1, 11):
            with store.transaction() as txn:
                txn.marks[key] = count

    run_concurrently(spark, [partial(commit_updates, key) for key in "abcd"])
    assert (store.snapshot().version, store.snapshot().marks) == (
        40,
        dict.fromkeys("abcd", 10),
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    populate_store(store, {PRICE_HISTORY: PRICES})
    copied_store = Store(spark, shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    assert all("/copy/" in uri for uri in copied_store.read(PRICE_HISTORY).inputFiles())
    assert (
        copied_store.read(PRICE_HISTORY).count(),
        copied_store.superseded_folders(),
    ) == (5, [])


def test_setup_is_idempotent(spark, store, awkward, awkward_dir):
    setup.set_up(store)
    setup.set_up(store, awkward_dir)
    populate_store(store, {ASSETS: [asset("kept")]})
    setup.set_up(store, awkward_dir)
    for table in CORE_TABLES:
        name = store.catalog.name(table)
        assert spark.table(name).count() == (
            1 if table is ASSETS else len(awkward.get(table, []))
        )
        assert spark.catalog.getTable(name).description == table.description
    assert store.read(TICKS).count() == len(awkward[TICKS])


def test_attached_folder_is_registered_in_place_and_kept_after_partition_drop(
    store, tmp_path
):
    export_dir = Path(write_landing_file(tmp_path / "export", PRICE_HISTORY, PRICES))
    original_files = read_files_recursively(export_dir)
    attached = [Folder(export_dir.as_uri())]
    with store.transaction() as txn:
        txn.attach(PRICE_HISTORY, attached)
    setup.register(store, [PRICE_HISTORY])
    assert store.snapshot().folders(PRICE_HISTORY) == attached
    assert ids(store.catalog.read(PRICE_HISTORY)) == [1, 2, 3, 4, 5]
    populate_store(store, {PRICE_HISTORY: PRICES[:1]})
    assert ids(store.catalog.read(PRICE_HISTORY)) == [1]
    assert read_files_recursively(export_dir) == original_files


def test_working_store_does_not_modify_source_store(spark, store):
    populate_store(store, {PRICE_HISTORY: PRICES})
    working_store = create_working_store(spark, store.root, PRICE_HISTORY)
    with working_store.transaction() as txn:
        txn.delete(PRICE_HISTORY, before(datetime(2025, 3, 2, 20)))
    assert ids(working_store.read(PRICE_HISTORY)) == [3, 4, 5]
    assert ids(read_table(spark, store.root, PRICE_HISTORY)) == [1, 2, 3, 4, 5]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_session_defaults_to_temp_checkpoint_dir():
    recorded_dirs = []
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    assert [
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
    ] == recorded_dirs


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
