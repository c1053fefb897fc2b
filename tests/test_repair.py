"""Late rows, the repair of the hourly tables, compaction of the clean ledger and table profiles."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from chaintally import jobs
from chaintally.operators.state import STATE_COLUMNS
from chaintally.plans.hourly_job import read_output, read_state, run_hourly_job
from chaintally.plans.profile import column_profile
from chaintally.plans.repair import late_hours, repair_late_hours, restated_hours
from chaintally.sources.ledger import clean_ledger
from chaintally.sources.tables import Tables
from chaintally.streaming import ledger as SL
from chaintally.streaming.common import ledger_stream
from tests.delivery import copy_files, deliver


def _rows(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_late_rows_match_a_plain_replay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    ledger = clean_ledger(Tables(spark, base).ledger_txns, keep_ingested=True).ledger.select(
        "timestamp", "asset_id", "ingested_at", "amount", "close_amount").collect()
    want = {}
    closed, newest = {}, sorted(ledger, key=lambda r: -r.timestamp)
    labels = sorted((r.timestamp for r in jobs.processed_hours(spark, base).select("timestamp").collect()), reverse=True)
    at, least = 0, None
    for t in labels:
        while at < len(newest) and newest[at].timestamp >= t:
            least = newest[at].ingested_at if least is None else min(least, newest[at].ingested_at)
            at += 1
        closed[t] = least
    for r in ledger:
        t = r.timestamp // 3600 * 3600 + 3600
        if t in closed:
            want.setdefault((t, r.asset_id), []).append(r)

    def volume(rows):
        sums = [[x for r in rows if (x := r[c]) is not None] for c in ("amount", "close_amount")]
        return sum(map(sum, sums)) if all(sums) else None

    expected = Counter()
    for (t, asset), rows in want.items():
        in_time = [r for r in rows if r.ingested_at <= closed[t]]
        if len(in_time) < len(rows):
            expected[t, asset, closed[t], len(in_time), volume(in_time), len(rows), volume(rows)] += 1
    assert expected and _rows(late_hours(spark, base)) == expected


def test_repaired_tables_equal_one_run_over_the_whole_ledger(spark, data_dir):
    base, folder = os.path.join(data_dir, "sf0.001"), _new_folder()
    out, repaired = os.path.join(folder, "out"), os.path.join(folder, "repaired")
    first = late_hours(spark, base).agg(F.min("timestamp")).first()[0]
    full = clean_ledger(Tables(spark, base).ledger_txns).ledger
    # The made-up live run misses about half of the rows from the first late hour on.
    run_hourly_job(spark, base, out, clean_ledger=full.where((F.col("timestamp") < first - 3600) | (F.xxhash64("index") % 2 == 0)))
    assert repair_late_hours(spark, base, out, repaired) == first
    for name, batch in (("asset_metrics", jobs.asset_metrics_table), ("misc_metrics", jobs.misc_metrics_table),
                        ("balance_history", jobs.balance_history), ("economics", jobs.economics_table)):
        want = batch(spark, base)
        assert _rows(read_output(spark, repaired, name), want.columns) == _rows(want), name
    assert _rows(read_output(spark, out, "misc_metrics")) != _rows(read_output(spark, repaired, "misc_metrics"))


def test_late_rows_added_to_a_live_run_give_the_tables_of_a_whole_run(spark, every_hour):
    base, folder = every_hour, _new_folder()
    found = _rows(jobs.late_row_repair(spark, base, folder))
    assert found and found == _rows(late_hours(spark, base))
    live, repaired = os.path.join(folder, "live"), os.path.join(folder, "repaired")
    for name, batch in (("misc_metrics", jobs.misc_metrics_table), ("asset_metrics", jobs.asset_metrics_table),
                        ("transaction_metrics", jobs.transaction_metrics_table), ("balance_history", jobs.balance_history),
                        ("balance_metrics", jobs.balance_metrics_table), ("economics", jobs.economics_table)):
        want = _rows(batch(spark, base))
        assert _rows(read_output(spark, repaired, name), batch(spark, base).columns) == want, name
        assert _rows(read_output(spark, live, name), batch(spark, base).columns) != want, name
    last = read_output(spark, repaired, "balance_metrics").agg(F.max("timestamp")).first()[0]
    assert _rows(read_state(spark, repaired, last)) == _rows(jobs.balance_state_table(spark, base))
    assert not any(run_hourly_job(spark, base, repaired).values())

    versions, states, differ, changed = {}, ({}, {}), set(), {}
    for side, folder in enumerate((live, repaired)):
        for r in read_output(spark, folder, "balance_history").select("hour", *STATE_COLUMNS).collect():
            versions.setdefault(r.hour, []).append((side, r.address, tuple(r)[2:]))
    for hour in sorted(versions):
        for side, address, version in versions[hour]:
            states[side][address] = version
        for address in {a for _, a, _ in versions[hour]}:
            (differ.discard if states[0].get(address) == states[1].get(address) else differ.add)(address)
        changed[hour] = len(differ)
    restated = restated_hours(spark, live, repaired).orderBy("timestamp").collect()
    count, written = 0, {r.timestamp: r for r in read_output(spark, live, "economics").collect()}
    assert len(restated) == len(written)
    for r in restated:
        count = changed.get(r.timestamp, count)
        assert r.changed_addresses == count and r.written_realized_cap == written[r.timestamp].realized_cap
    assert any(r.written_realized_cap != r.realized_cap for r in restated)


def test_compaction_keeps_rows_and_lets_the_stream_go_on(spark, data_dir):
    base, run = os.path.join(data_dir, "odd"), _new_folder()
    raw = Tables(spark, base).ledger_txns
    files = deliver(raw, "ingested_at", os.path.join(run, "all"), 6)
    out, compacted, source, progress = (os.path.join(run, n) for n in ("out", "compacted", "in", "progress"))
    copy_files(files[:4], source)
    once = {"availableNow": True}
    SL.start_clean_ledger(ledger_stream(spark, source, 1), out, progress, trigger=once).awaitTermination()
    SL.compact_clean_ledger(spark, out, compacted)
    assert _rows(SL.read_clean_ledger(spark, compacted)) == _rows(SL.read_clean_ledger(spark, out))
    days = SL.compaction_report(spark, out, compacted).collect()
    assert sum(d.rows for d in days) == SL.read_clean_ledger(spark, out).count()
    assert sum(d.files_after for d in days) < sum(d.files_before for d in days)
    copy_files(files[4:], source)
    SL.start_clean_ledger(ledger_stream(spark, source, 1), compacted, progress, trigger=once).awaitTermination()
    assert _rows(SL.read_clean_ledger(spark, compacted)) == _rows(jobs.ledger_load_validate(spark, base))
    assert SL.read_quarantine(spark, compacted).count() == jobs.ledger_quarantine(spark, base).count()


def test_profile_of_written_tables(spark, data_dir):
    base, out = os.path.join(data_dir, "odd"), os.path.join(_new_folder(), "out")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.hourly_indicator_job_tables(spark, base, out).collect()}
    tph = jobs.misc_metrics_table(spark, base).agg(F.count("*"), F.sum("tph")).first()
    assert found["stats_misc_metrics", "tph"] == ("long", tph[0], tph[0], float(tph[1]))
    assert found["stats_balances", "balance"][0] == "decimal(24,0)"
    assert found["stats_exceptional_addresses", "owner"][3] is None
    assert len(found) == 7 + 9 + 2 + 4 + 10 + 3


def test_profile_names_all_columns_when_no_hour_is_processed(spark, data_dir):
    found = jobs.hourly_indicator_job_tables(spark, os.path.join(data_dir, "odd"), now=1560500000).collect()
    assert len(found) == 7 + 9 + 2 + 4 + 10 + 3 and {r["rows"] for r in found if r.table_name != "stats_exceptional_addresses"} == {0}


def test_profile_sums_beyond_a_long(spark):
    table = spark.createDataFrame([(2**62, "a"), (2**62, None), (2**62, "b"), (None, "c")], "n long, s string")
    assert [tuple(r) for r in column_profile("t", table).collect()] == [("t", "n", "long", 4, 3, 3.0 * 2**62), ("t", "s", "string", 4, 3, None)]
