import datetime as dt
import os

from pyspark.sql import functions as F

from sparkmine.operators import baskets as B
from sparkmine.operators import text as T
from sparkmine.sources.tables import BOOK_LINES, BROWSE_SESSIONS
from sparkmine.streaming import counts as S
from sparkmine.streaming.change_log import ChangeLog
from sparkmine.streaming.incremental import RuleStore

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _session(sid, items, start_day, load_day):
    return (sid, None, DAY + dt.timedelta(days=start_day), DAY + dt.timedelta(days=load_day), items)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_item_support_stream_with_restart(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    first = [_session(1, "A B A", 0, 0), _session(2, " B\tC\r", 0, 0), _session(1, "A B A", 0, 0)]
    second = [_session(3, "C", 0, 5), _session(2, " B\tC\r", 0, 6), _session(4, "", 1, 6)]
    _write(spark, first, BROWSE_SESSIONS, f"{src}/a")
    S.run_to_end(S.start_item_support(spark, f"{src}/*", table, ckpt))
    mid = {r.item: r.support for r in S.current_counts(spark, table, ["item"], "support").collect()}
    assert mid == {"A": 2, "B": 2, "C": 1}
    # A restart after more rows arrive picks up only the new file; the late
    # repeat of session 2 adds nothing.
    _write(spark, second, BROWSE_SESSIONS, f"{src}/b")
    S.run_to_end(S.start_item_support(spark, f"{src}/*", table, ckpt))
    final = {r.item: r.support for r in S.current_counts(spark, table, ["item"], "support").collect()}
    assert final == {"A": 2, "B": 2, "C": 2}
    # Restarting with nothing new changes nothing.
    S.run_to_end(S.start_item_support(spark, f"{src}/*", table, ckpt))
    again = {r.item: r.support for r in S.current_counts(spark, table, ["item"], "support").collect()}
    assert again == final


def test_seen_sessions_are_kept_on_disk_in_any_session(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    _write(spark, [_session(1, "A", 0, 0)], BROWSE_SESSIONS, f"{src}/a")
    former = spark.conf.get(S.STATE_STORE)
    query = S.start_item_support(spark, f"{src}/*", table, ckpt)
    S.run_to_end(query)
    assert all("rocksdbCommitCheckpointLatency" in state.customMetrics for state in query.lastProgress.stateOperators)
    assert spark.conf.get(S.STATE_STORE) == former


def test_daily_support_counts_late_rows(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    _write(spark, [_session(1, "A", 0, 0), _session(2, "A B", 1, 1)], BROWSE_SESSIONS, f"{src}/a")
    S.run_to_end(S.start_daily_item_support(spark, f"{src}/*", table, ckpt))
    _write(spark, [_session(3, "A", 0, 4)], BROWSE_SESSIONS, f"{src}/b")
    S.run_to_end(S.start_daily_item_support(spark, f"{src}/*", table, ckpt))
    got = {(r.day.isoformat(), r.item): r.support for r in S.current_counts(spark, table, ["day", "item"], "support").collect()}
    assert got == {("2026-03-01", "A"): 2, ("2026-03-02", "A"): 1, ("2026-03-02", "B"): 1}


def test_word_count_stream(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    lines = [(0, 1, 1, "﻿The the"), (1, 1, 2, "café THE"), (2, 1, 3, "")]
    _write(spark, lines[:2], BOOK_LINES, f"{src}/a")
    S.run_to_end(S.start_word_count(spark, f"{src}/*", table, ckpt, merge_every=1))
    _write(spark, lines[2:] + [(3, 1, 4, "x the")], BOOK_LINES, f"{src}/b")
    S.run_to_end(S.start_word_count(spark, f"{src}/*", table, ckpt))
    got = {r.word: r.n for r in S.current_counts(spark, table, ["word"], "n").collect()}
    batch = spark.createDataFrame(lines + [(3, 1, 4, "x the")], BOOK_LINES)
    assert got == {r.word: r.n for r in T.word_count(batch).collect()}


def test_rule_store_is_idempotent(spark, scratch_dir):
    rows = [
        _session(1, "a a b", 0, 0), _session(2, "a c", 0, 0), _session(3, "a b c", 0, 1),
        _session(2, "a c", 0, 1), _session(4, "Total a", 1, 2), _session(5, "", 2, 2),
    ]
    df = spark.createDataFrame(rows, BROWSE_SESSIONS)
    store = RuleStore(spark, os.path.join(scratch_dir, "store"), merge_every=2)
    for day in range(3):
        load = df.where(F.to_date("loaded_at") == F.lit((DAY + dt.timedelta(days=day)).date()))
        assert store.merge_load(f"d{day}", load)
    assert not store.merge_load("d1", df)
    batch = B.rule_confidence(spark.createDataFrame(
        [(["a", "a", "b"],), (["a", "c"],), (["a", "b", "c"],), (["Total", "a"],), ([],)], "items array<string>"), 0)
    got = sorted(map(tuple, store.rules(0).collect()))
    assert got == sorted(map(tuple, batch.collect()))


def test_change_log_reads_only_what_follows_the_last_merge(spark, scratch_dir):
    def change(*rows):
        return spark.createDataFrame(rows, "key string, n long")

    for totals, want in ((False, {"a": 17, "b": 5, "c": 1}), (True, {"a": 9, "b": 3, "c": 1})):
        log = ChangeLog(spark, f"{scratch_dir}/{totals}", ["key"], "n", totals)
        assert log.read() is None
        log.write(change(("a", 8), ("b", 2)), 0)
        log.write(change(("b", 100)), 1)
        # A change that is written again replaces the former one, also after a merge.
        log.merge(1)
        log.write(change(("b", 3)), 1)
        log.merge(1)
        log.write(change(("a", 9), ("c", 1)), 2)
        assert {r.key: r.n for r in log.read().collect()} == want
        assert {r.key: r.n for r in log.read(upto=1).collect()} == {"a": 8, "b": want["b"]}
        assert len({file.rsplit("/", 2)[1] for file in log.read().inputFiles()}) == 2


def test_a_load_is_parsed_once(spark, scratch_dir):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(items):
        parsed.add(1)
        return items

    rows = spark.createDataFrame([_session(at, "a b", 0, 0) for at in range(5)], BROWSE_SESSIONS)
    store = RuleStore(spark, os.path.join(scratch_dir, "store"))
    store.merge_load("first", rows.withColumn("items", counted("items")))
    assert parsed.value == 5
    assert {r.item: r.support for r in store.supports().collect()} == {"a": 5, "b": 5}


def test_rule_store_keeps_one_order_of_each_pair(spark, scratch_dir):
    baskets = spark.createDataFrame([(["a", "a", "b"],), (["c", "a"],), (["b", "Total"],)], "items array<string>")
    rows = [_session(1, "a a b", 0, 0), _session(2, "c a", 0, 0), _session(3, "b Total", 0, 0)]
    store = RuleStore(spark, os.path.join(scratch_dir, "store"))
    store.merge_load("first", spark.createDataFrame(rows, BROWSE_SESSIONS))
    stored = {(r.antecedent, r.consequent): r.pair_count for r in store._pairs.read().collect()}
    assert stored == {("a", "a"): 2, ("a", "b"): 2, ("a", "c"): 1, ("Total", "b"): 1}
    assert sorted(store.pair_counts().collect()) == sorted(B.pair_counts(baskets).collect())


def test_rule_store_reads_logs_with_both_orders(spark, scratch_dir):
    store = RuleStore(spark, os.path.join(scratch_dir, "store"), merge_every=2)
    store.merge_load("first", spark.createDataFrame([_session(1, "b a a", 0, 0)], BROWSE_SESSIONS))
    store._pairs.write(B.pair_counts(spark.createDataFrame([(["b", "a", "a"],)], "items array<string>")), 1)
    store.merge_load("second", spark.createDataFrame([_session(2, "a b", 0, 1)], BROWSE_SESSIONS))
    assert {tuple(r) for r in store.pair_counts().collect()} == {("a", "a", 2), ("a", "b", 3), ("b", "a", 3)}
