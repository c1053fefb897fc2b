"""Queries compared with reference SQL over the same tables."""

import os

import pytest

from chaintally import jobs
from chaintally.jobs import (
    ACCOUNT_SNAPSHOTS_SQL,
    APPLY_SYSTEM_BALANCES_SQL,
    SEED_STATE_SQL,
    UPSERT_BALANCES_SQL,
    LEDGER_TIME_COLUMNS_SQL,
    RESUME_AFTER_STOP_SQL,
    SCAN_LEDGER_RANGE_SQL,
)
from chaintally.operators.activity import (
    HOURLY_ASSET_METRICS_SQL,
    HOURLY_THROUGHPUT_SQL,
    NATIVE_VOLUME_SQL,
    TRAILING_NATIVE_VOLUME_SQL,
    TRANSACTION_METRICS_SQL,
)
from chaintally.operators.cohorts import COHORT_MVRV_SQL, SNAPSHOT_MVRV_SQL, VALUE_AT_LAST_MOVE_SQL
from chaintally.operators.distribution import BALANCE_METRICS_SQL
from chaintally.operators.flows import EXCHANGE_INFLOWS_SQL, LARGE_OUTFLOWS_SQL
from chaintally.operators.hours import HOURLY_PRICE_SQL, PROCESSED_HOURS_SQL, SYSTEM_BALANCES_SQL
from chaintally.operators.legs import BALANCE_LEGS_SQL, LATEST_BALANCES_SQL, NATIVE_TRANSFERS_SQL
from chaintally.sources.ledger import CLEAN_LEDGER_SQL, HIGH_WATER_MARKS_SQL
from chaintally.operators.state import MARK_TO_PRICE_SQL
from chaintally.sources.prices import DAILY_PRICES_SQL, PRICE_JOB_RESUME_SQL
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    ("ledger_load_validate", CLEAN_LEDGER_SQL, None),
    ("ledger_high_water_marks", HIGH_WATER_MARKS_SQL, None),
    ("daily_price_load", DAILY_PRICES_SQL, None),
    ("processed_hours", PROCESSED_HOURS_SQL, None),
    ("misc_metrics_table", HOURLY_THROUGHPUT_SQL, None),
    ("asset_metrics_table", HOURLY_ASSET_METRICS_SQL, None),
    ("exchange_inflow_monitor", EXCHANGE_INFLOWS_SQL, None),
    ("large_outflows", LARGE_OUTFLOWS_SQL, None),
    ("balance_metrics_table", BALANCE_METRICS_SQL, 0.0100001),
    ("transaction_metrics_table", TRANSACTION_METRICS_SQL, None),
    ("native_volume_at", NATIVE_VOLUME_SQL, None),
    ("trailing_native_volume", TRAILING_NATIVE_VOLUME_SQL, None),
    ("hourly_price", HOURLY_PRICE_SQL, None),
    ("system_balances_hourly", SYSTEM_BALANCES_SQL, None),
    ("native_transfers_since", NATIVE_TRANSFERS_SQL, None),
    ("balance_legs", BALANCE_LEGS_SQL, None),
    ("latest_balances", LATEST_BALANCES_SQL, None),
    ("ledger_time_columns", LEDGER_TIME_COLUMNS_SQL, None),
    ("resume_after_stop", RESUME_AFTER_STOP_SQL, None),
    ("scan_ledger_range", SCAN_LEDGER_RANGE_SQL, None),
    ("account_snapshot_ingest", ACCOUNT_SNAPSHOTS_SQL, None),
    ("value_at_last_move", VALUE_AT_LAST_MOVE_SQL, None),
    ("snapshot_mvrv", SNAPSHOT_MVRV_SQL, 1e-6),
    ("cohort_mvrv", COHORT_MVRV_SQL, 1e-6),
    ("seed_state_tables", SEED_STATE_SQL, None),
    ("upsert_balances", UPSERT_BALANCES_SQL, None),
    ("apply_system_balances", APPLY_SYSTEM_BALANCES_SQL, None),
    ("mark_to_price", MARK_TO_PRICE_SQL, None),
    ("price_job_resume", PRICE_JOB_RESUME_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, name, sql, tol):
    base = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, base)
    cols = df.columns
    con = duck(base)
    assert_same(rows_of_spark(df, cols), rows_of_sql(con, sql, cols), tol or 0.0)
