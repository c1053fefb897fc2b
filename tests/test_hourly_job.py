"""The hourly job: runs split at any hours write what one run writes, and replays write nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chaintally import jobs
from chaintally.plans.hourly_job import OUTPUTS, read_output, read_state, run_hourly_job


def _same(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_split_runs_equal_a_single_run(spark, data_dir, every_hour, scale):
    base = every_hour if scale == "odd" else os.path.join(data_dir, scale)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = run_hourly_job(spark, base, out, now=1566000000)
    second = run_hourly_job(spark, base, out, now=1571000000)
    third = run_hourly_job(spark, base, out)
    again = run_hourly_job(spark, base, out)
    assert first["balance_metrics"] > 0
    assert all(n == 0 for n in again.values())
    assert _same(read_output(spark, out, "economics"), jobs.economics_table(spark, base))
    assert _same(read_output(spark, out, "balance_metrics"), jobs.balance_metrics_table(spark, base))
    assert _same(read_output(spark, out, "asset_metrics"), jobs.asset_metrics_table(spark, base))
    assert _same(read_output(spark, out, "misc_metrics"), jobs.misc_metrics_table(spark, base))
    assert _same(read_output(spark, out, "transaction_metrics"), jobs.transaction_metrics_table(spark, base))
    assert _same(read_output(spark, out, "balance_history"), jobs.balance_history(spark, base))
    assert {name for name, _, _ in OUTPUTS} | {"balance_state"} == set(os.listdir(out))
    last = read_output(spark, out, "balance_metrics").agg(F.max("timestamp")).first()[0]
    assert _same(read_state(spark, out, last), jobs.balance_state_table(spark, base))
