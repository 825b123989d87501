import json
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import baskets as B
from sparkmine.plans import browsing as P
from sparkmine.sources.sinks import result_path
from tests.oracle import assert_same


def _baskets(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "items array<string>")


def test_two_carts(spark):
    rules = B.rule_confidence(_baskets(spark, [["a", "b"], ["a", "c"]]), threshold=0)
    got = {(r.antecedent, r.consequent): r.confidence for r in rules.collect()}
    assert got == {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "a"): 1.0, ("c", "a"): 1.0}
    assert {r.antecedent for r in B.rule_confidence(_baskets(spark, [["a", "b"], ["a", "c"]]), 1).collect()} == {"a"}
    assert B.rule_confidence(_baskets(spark, [["a", "b"], ["a", "c"]]), 2).count() == 0


EDGE = [["a", "a", "b"], ["a", "c"], ["a", "b", "c"], ["Total", "a"], []]


def test_repeats_and_total(spark):
    rules = B.rule_confidence(_baskets(spark, EDGE), threshold=0)
    got = {(r.antecedent, r.consequent): (r.pair_count, r.support) for r in rules.collect()}
    assert got == {
        ("Total", "a"): (1, 1), ("a", "Total"): (1, 5), ("a", "a"): (2, 5), ("a", "b"): (3, 5),
        ("a", "c"): (2, 5), ("b", "a"): (3, 2), ("b", "c"): (1, 2), ("c", "a"): (2, 2), ("c", "b"): (1, 2),
    }
    distinct = B.rule_confidence(_baskets(spark, EDGE), threshold=0, distinct=True)
    got = {(r.antecedent, r.consequent): (r.pair_count, r.support) for r in distinct.collect()}
    assert got == {
        ("Total", "a"): (1, 1), ("a", "Total"): (1, 4), ("a", "b"): (2, 4), ("a", "c"): (2, 4),
        ("b", "a"): (2, 2), ("b", "c"): (1, 2), ("c", "a"): (2, 2), ("c", "b"): (1, 2),
    }


def test_triples(spark):
    got = {tuple(r["items"]): (r.n, r.support) for r in B.itemset_confidence(_baskets(spark, EDGE), 3, 0).collect()}
    assert got[("a", "a", "b")] == (2, 5)
    assert got[("a", "b", "c")] == (1, 5)
    assert got[("b", "a", "c")] == (1, 2)
    assert sum(1 for k in got if sorted(k) == ["a", "a", "b"]) == 3
    assert sum(1 for k in got if sorted(k) == ["a", "b", "c"]) == 6


def test_tuple_counts_match_every_ordering(spark):
    draw = random.Random(5)
    rows = [[draw.choice("abcd") for _ in range(draw.randrange(7))] for _ in range(40)]
    for size in (2, 3):
        want = Counter(some for row in rows for some in permutations(row, size))
        got = {tuple(r["items"]): r.n for r in B.tuple_counts(_baskets(spark, rows), size).collect()}
        assert got == dict(want)


def test_recommendations_leave_out_seen_items_and_break_ties_by_code(spark):
    seen = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "z")], "visitor_id long, item string")
    rules = spark.createDataFrame(
        [("a", "b", 0.9), ("a", "d", 0.5), ("b", "d", 0.5), ("b", "c", 0.5), ("a", "e", 0.1), ("c", "f", 1.0)],
        "antecedent string, consequent string, confidence double",
    )
    got = [tuple(r) for r in B.recommend_unseen(seen, rules, "visitor_id", 2).orderBy("visitor_id", "rank").collect()]
    assert got == [(1, 1, "c", "b", 0.5), (1, 2, "d", "a", 0.5)]


def test_visitor_lines_hold_the_table(spark, sf0001, tmp_path):
    for _ in range(2):
        table = P.recommend_items_for_visitors(spark, sf0001, output_dir=str(tmp_path))
    path = result_path(spark, sf0001, "visitor_items_text", str(tmp_path))
    lines = dict(row.value.split("\t") for row in spark.read.text(path).collect())
    want = {}
    for row in table.orderBy("visitor_id", "rank").collect():
        want.setdefault(str(row.visitor_id), []).append([row["item"], row.confidence])
    assert want and {visitor: json.loads(line) for visitor, line in lines.items()} == want


def test_stripes_ordering(spark):
    stripes = B.item_stripes(_baskets(spark, EDGE + [["z"]]), threshold=0)
    got = {r.item: (r.support, [(o.item, o.n) for o in r.others]) for r in stripes.collect()}
    assert got["a"] == (5, [("b", 3), ("a", 2), ("c", 2), ("Total", 1)])
    assert got["z"] == (1, [])


@pytest.mark.parametrize("query,sql", [
    (P.item_support, P.ITEM_SUPPORT_SQL),
    (P.item_stripes, P.ITEM_STRIPES_SQL),
    (P.frequent_items, P.FREQUENT_ITEMS_SQL),
    (P.pair_counts, P.PAIR_COUNTS_SQL),
    (P.rule_confidence, P.RULE_CONFIDENCE_SQL),
    (P.rule_confidence_distinct, P.RULE_CONFIDENCE_DISTINCT_SQL),
    (P.top_rules, P.TOP_RULES_SQL),
    (P.top_rules_distinct, P.TOP_RULES_DISTINCT_SQL),
    (P.best_rule, P.BEST_RULE_SQL),
    (P.top_rules_per_item, P.TOP_RULES_PER_ITEM_SQL),
    (P.parse_sessions, P.PARSE_SESSIONS_SQL),
    (P.item_stripes_distinct, P.ITEM_STRIPES_DISTINCT_SQL),
    (P.recommend_items_for_visitors, P.RECOMMEND_ITEMS_FOR_VISITORS_SQL),
    (P.compare_item_suggestions_on_later_sessions, P.COMPARE_ITEM_SUGGESTIONS_ON_LATER_SESSIONS_SQL),
])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_triples_match_sql(spark, sf0001):
    assert_same(P.triple_rule_confidence(spark, sf0001), sf0001, P.TRIPLE_RULE_CONFIDENCE_SQL)


def test_laws(spark, odd_dir):
    pairs = P.pair_counts(spark, odd_dir)
    mirrored = pairs.alias("p").join(
        pairs.alias("q"),
        (F.col("p.antecedent") == F.col("q.consequent")) & (F.col("p.consequent") == F.col("q.antecedent")),
        "left",
    ).where(F.col("q.pair_count").isNull() | (F.col("p.pair_count") != F.col("q.pair_count")))
    assert mirrored.count() == 0
    distinct = P.rule_confidence_distinct(spark, odd_dir)
    assert distinct.where((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0
    assert distinct.where(F.col("antecedent") == F.col("consequent")).count() == 0


def test_triples_match_every_ordering_at_any_threshold(spark):
    draw = random.Random(9)
    rows = [[draw.choice("aaabbcdefg") for _ in range(draw.randrange(7))] for _ in range(40)] * 2 + [None]
    support = Counter(code for row in rows for code in row or [])
    for threshold in (0, 30, 10 ** 6):
        want = {
            some: (n, support[some[0]])
            for some, n in Counter(some for row in rows for some in permutations(row or [], 3)).items() if support[some[0]] > threshold
        }
        got = B.itemset_confidence(_baskets(spark, rows), 3, threshold).collect()
        assert len(got) == len(want) and {tuple(r["items"]): (r.n, r.support) for r in got} == want


def test_recommendations_reach_beyond_the_first_block_of_rules(spark):
    codes = [f"c{at:03}" for at in range(3 * B.RULES_IN_BLOCK)]
    rules = spark.createDataFrame([("a", code, 1 - at / 1000) for at, code in enumerate(codes)], "antecedent string, consequent string, confidence double")
    read = codes[:2 * B.RULES_IN_BLOCK]
    seen = spark.createDataFrame([(1, code) for code in ["a", *read]] + [(2, "a")], "visitor_id long, item string")
    got = B.recommend_unseen(seen, rules, "visitor_id", 3).orderBy("visitor_id", "rank").collect()
    assert [(r.visitor_id, r["item"]) for r in got] == [(1, code) for code in codes[len(read):][:3]] + [(2, code) for code in codes[:3]]


def test_an_owner_meets_few_of_the_rules_that_apply(spark, monkeypatch):
    draw = random.Random(11)
    codes = [f"i{k:02d}" for k in range(60)]
    rules = [(a, b, draw.randrange(1, 400) / 100 ** draw.randrange(1, 4)) for a in codes for b in codes if a != b]
    # The last owner has seen all but two codes, and another one nothing that leads on.
    seen = [(owner, code) for owner in range(20) for code in draw.sample(codes, 30)] + [(20, code) for code in codes[2:]] + [(21, "other")]
    rounds, options = [], B._options
    monkeypatch.setattr(B, "_options", lambda *args: rounds.append(options(*args)) or rounds[-1])
    got = B.recommend_unseen(
        spark.createDataFrame(seen, "visitor_id long, item string"),
        spark.createDataFrame(rules, "antecedent string, consequent string, confidence double"), "visitor_id", 3,
    ).collect()
    want = set()
    for owner in range(21):
        own = {code for who, code in seen if who == owner}
        best = {}
        for a, b, confidence in rules:
            if a in own and b not in own:
                best[b] = min(best.get(b, (0, "")), (-confidence, a))
        ranked = sorted((loss, b, a) for b, (loss, a) in best.items())[:3]
        want |= {(owner, rank, b, a, -loss) for rank, (loss, b, a) in enumerate(ranked, 1)}
    assert len(got) == len(want) and {tuple(row) for row in got} == want
    applying = sum(a == code for _, code in seen for a, _, _ in rules)
    assert len(rounds) > 1 and sum(some.count() for some in rounds) < applying / 2


def _set_rules(rows, threshold, n):
    """The rules of every frequent set of two or more codes, by trying all sets."""
    rows = [set(row or []) for row in rows]
    codes = sorted(set().union(*rows))
    want = {}
    for size in range(2, len(codes) + 1):
        for some in combinations(codes, size):
            support = sum(row.issuperset(some) for row in rows)
            if support <= threshold:
                continue
            counts = Counter(code for row in rows if row.issuperset(some) for code in row.difference(some))
            best = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:n]
            want |= {(some, rank): (code, count, support, count / support) for rank, (code, count) in enumerate(best, 1)}
    return want


def test_item_set_rules_match_trying_all_sets(spark):
    draw = random.Random(3)
    # Repeated baskets, repeated codes, empty and null ones, upper case before lower.
    rows = [[draw.choice("aaabbbccdeFg") for _ in range(draw.randrange(9))] for _ in range(60)] * 2 + [[], None, ["z"]]
    for threshold, n in ((3, 15), (10, 2), (10 ** 6, 15)):
        got = B.item_set_rules(_baskets(spark, rows), threshold, n).collect()
        want = _set_rules(rows, threshold, n)
        assert len(got) == len(want) and {(tuple(r["items"]), r["rank"]): tuple(r)[2:] for r in got} == want
    assert any(len(some) > 3 for some, _ in _set_rules(rows, 3, 15))


def test_item_set_rules_store_no_basket_with_each_of_its_sets(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(B, "stored_once", lambda df: stored.append(set(df.columns)) or df)
    rows = [["a", "b", "c"], ["a", "b", "c", "d"], ["a", "b"]]
    few = B.item_set_rules(_baskets(spark, rows), 1, 15)
    assert stored and not any("_all" in columns for columns in stored)
    # The same where the sets are too many to be sent to all tasks.
    monkeypatch.setattr(B, "SETS_SENT", 0)
    many = B.item_set_rules(_baskets(spark, rows), 1, 15)
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 7


def test_item_set_rules_need_a_share_of_all_sessions(spark, odd_dir, monkeypatch):
    support = {tuple(r["items"]): r.support for r in P.item_set_rules(spark, odd_dir).collect()}
    assert support and min(support.values()) > 100
    # All parts of a listed set are listed.
    assert all(part in support for some in support for part in combinations(some, len(some) - 1) if len(part) > 1)
    monkeypatch.setattr(P, "SETS_PER_SESSIONS", 50)
    sessions = P.sessions(spark, odd_dir).count()
    fewer = {tuple(r["items"]) for r in P.item_set_rules(spark, odd_dir).collect()}
    assert fewer == {some for some, held in support.items() if held > sessions / 50}


def test_popular_items_leave_out_seen_ones(spark):
    seen = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "c")], "visitor_id long, item string")
    supports = spark.createDataFrame([("a", 9), ("d", 5), ("B", 5), ("b", 7), ("c", 1)], "item string, support long")
    got = B.popular_unseen(seen, supports, "visitor_id", 2).orderBy("visitor_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, "B"), (1, 2, "d"), (2, 1, "a"), (2, 2, "b")]
    assert B.popular_unseen(seen.limit(0), supports, "visitor_id", 2).count() == 0


def test_triples_are_counted_without_a_shuffle_of_triples(spark):
    baskets = [["a", "b", "c", "a"], ["c", "b", "a"], ["d", "a"], ["b", "c", "d"]] * 3
    df = spark.createDataFrame([(items,) for items in baskets], "items array<string>")
    found = B.itemset_confidence(df, size=3, threshold=6)
    counts = Counter(t for items in baskets for t in permutations(items, 3))
    support = Counter(code for items in baskets for code in items)
    assert {tuple(r["items"]): (r.n, r.support) for r in found.collect()} == {t: (n, support[t[0]]) for t, n in counts.items() if support[t[0]] > 6}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Baskets go to the task of each triple's last code.
    assert "Exchange hashpartitioning(_c2" in plan and "Exchange hashpartitioning(_c0" not in plan


def test_rules_to_be_ranked_are_dealt_by_the_number_of_pairs(spark, monkeypatch):
    # Repeated codes, an empty basket and a null one.
    baskets = _baskets(spark, [["a", "b", "c", "a"], ["c", "b", "a"], ["d", "a"], [], None] * 20)
    plain = B.rule_confidence(baskets, 10)
    monkeypatch.setattr(B, "PAIRS_IN_TASK", 20)
    ranked = B.rule_confidence(baskets, 10, ranked=True)
    assert plain.count() and sorted(ranked.collect()) == sorted(plain.collect())
    # 20 times 12, 6 and 2 ordered pairs.
    assert "hashpartitioning(antecedent" in (plan := ranked._jdf.queryExecution().executedPlan().toString())
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert B.rule_confidence(baskets.limit(0), 10, ranked=True).count() == 0


@pytest.mark.parametrize("job", [P.recommend_items_for_visitors, P.compare_item_suggestions_on_later_sessions])
def test_suggestions_sort_rules_in_tasks_that_grow_in_number(spark, sf0001, monkeypatch, job):
    asked = []
    real = B.rule_confidence
    monkeypatch.setattr(B, "rule_confidence", lambda *args, **kwargs: asked.append(kwargs.get("ranked")) or real(*args, **kwargs))
    job(spark, sf0001)
    assert asked == [True]
