"""Tests that retention deletes exactly the expired rows, including after a crash or rerun."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from quotelake.plans import maintenance
from quotelake.queries.inputs import AS_OF, create_working_store
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    PRICE_HISTORY,
    RANKING_HISTORY,
)
from tests.helpers import (
    SimulatedCrash,
    create_df,
    collect_as_dict,
    price,
    collect_sorted_rows,
    stop_at_write_of,
)


def get_table_statistics(store, table) -> str:
    metadata_rows = store.spark.sql(
        f"DESCRIBE EXTENDED {store.catalog.name(table)}"
    ).collect()
    return next(row.data_type for row in metadata_rows if row.col_name == "Statistics")


def test_retention_preserves_unexpired_rows_and_refreshes_statistics(
    spark, awkward, awkward_dir
):
    store = create_working_store(spark, awkward_dir, ASSETS, *ANALYSIS_TABLES)
    with pytest.raises(SimulatedCrash), stop_at_write_of(RANKING_HISTORY):
        maintenance.run_maintenance(store, AS_OF, base_days=1)
    maintenance.run_maintenance(store, AS_OF, base_days=2)
    retention_days = {"volatility_analysis": 2, "top_movers": 2, "market_sentiment": 4}
    retention_days |= {"ranking_history": 6, "reports": 30}
    for table in (ASSETS, *ANALYSIS_TABLES):
        expected = awkward[table]
        if table.name in retention_days:
            cutoff = datetime(2025, 3, 31) - timedelta(days=retention_days[table.name])
            expected = [
                row for row in expected if (row[table.time] or cutoff) >= cutoff
            ]
            assert 0 < len(expected) < len(awkward[table])
        assert collect_sorted_rows(
            store.read(table), *table.columns
        ) == collect_sorted_rows(create_df(spark, table, expected))
        assert get_table_statistics(store, table).endswith(f" {len(expected)} rows")
    rerun_df = maintenance.run_maintenance(store, AS_OF, base_days=2)
    assert collect_as_dict(rerun_df, "table_name", "rows_deleted") == dict.fromkeys(
        retention_days, 0
    )


def test_history_maintenance_applies_exact_cutoff_and_compacts_partitions(spark, store):
    cutoff = AS_OF - timedelta(days=5)
    times = [
        cutoff - timedelta(microseconds=1),
        cutoff,
        None,
        "2025-03-29",
        "2025-03-29 02:00",
    ]
    with store.transaction() as txn:
        for n, time in enumerate(times):
            txn.append(
                PRICE_HISTORY, create_df(spark, PRICE_HISTORY, [price(n, "a", time, 1)])
            )
    runs = [
        maintenance.run_history_maintenance(store, AS_OF, days=5).first()
        for _ in range(2)
    ]
    assert [(run.deleted_records, run.oldest_kept) for run in runs] == [
        (1, cutoff),
        (0, cutoff),
    ]
    assert collect_sorted_rows(store.read(PRICE_HISTORY), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert [f.day for f in store.snapshot().folders(PRICE_HISTORY)].count(
        "2025-03-29"
    ) == 1
    assert get_table_statistics(store, PRICE_HISTORY).endswith(" 4 rows")


def test_rejects_negative_retention_period(store):
    with pytest.raises(ValueError, match="negative"):
        maintenance.run_history_maintenance(store, AS_OF, days=-1)
