"""Keyed and seeded writes: replays and second runs change nothing."""

import os
import tempfile

from chaintally import jobs
from chaintally.plans.sinks import append_absent, high_water_mark, insert_if_absent, write_table


def test_seed_tables_write_once(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert jobs.seed_tables(spark, base, out) == {
        "balance_state": True, "exceptional_registry": True, "exchange_registry": True}
    assert jobs.seed_tables(spark, base, out) == {
        "balance_state": False, "exceptional_registry": False, "exchange_registry": False}
    state = spark.read.parquet(os.path.join(out, "balance_state"))
    assert state.count() == spark.read.parquet(os.path.join(base, "genesis_balances.parquet")).count()
    reg = spark.read.parquet(os.path.join(out, "exchange_registry"))
    listed = spark.read.parquet(os.path.join(base, "exchange_list.parquet")).select("address").distinct()
    assert reg.count() == reg.select("address").distinct().count() == listed.count()


def test_keyed_appends_keep_the_first_row(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    again = spark.createDataFrame([(2, "changed"), (3, "c")], "k long, v string")
    assert append_absent(spark, out, first, ["k"]) == 2
    assert append_absent(spark, out, again, ["k"]) == 1
    assert append_absent(spark, out, again, ["k"]) == 0
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert got == {(1, "a"), (2, "b"), (3, "c")}
    merged = insert_if_absent(first, again, ["k"])
    assert {tuple(r) for r in merged.collect()} == {(1, "a"), (2, "b"), (3, "c")}
    assert high_water_mark(spark, out, "k", 0) == 3
    assert high_water_mark(spark, out + "-missing", "k", 1560556799) == 1560556799
    write_table(first, out + "-copy", "overwrite")
    write_table(first, out + "-copy", "overwrite")
    assert spark.read.parquet(out + "-copy").count() == 2
