"""Jobs over the stored browsing sessions.

Every job reads ``browse_sessions`` from a table folder with its declared
schema, collapses repeated deliveries of a session to one basket, and runs
the basket operators. Jobs whose result is a deliverable write it as a table
(replacing the previous run's) and return the table as read back.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``browse_sessions``; the test-suite runs them on DuckDB as an independent
check of the Spark plans.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import baskets as B
from sparkmine.session import stored_once
from sparkmine.sources.parsers import parse_sessions as _parse_sessions
from sparkmine.sources.sinks import result_path, write_table, write_text_lines
from sparkmine.sources.tables import read_table
from sparkmine.streaming.incremental import RuleStore, merge_by_load_day

THRESHOLD = B.DEFAULT_THRESHOLD
TOP = B.DEFAULT_TOP

# A set of items counts as frequent only above this share of all sessions, too.
SETS_PER_SESSIONS = 1000
# Suggestions are learnt from the sessions before this moment and judged by the others.
LEARNT_BEFORE = datetime.datetime(2026, 3, 25, tzinfo=datetime.timezone.utc)


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per distinct session (lazy)."""
    return _parse_sessions(read_table(spark, tables_dir, "browse_sessions"))


def parse_sessions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse browsing rows into one basket per session and write the baskets."""
    path = result_path(spark, tables_dir, "baskets", output_dir)
    return write_table(sessions(spark, tables_dir), path)


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every item code over all sessions."""
    return B.item_support(sessions(spark, tables_dir))


def frequent_items(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Items whose occurrence support is strictly above ``threshold``."""
    return B.frequent_items(item_support(spark, tables_dir), threshold)


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered co-occurrence counts of codes within sessions."""
    return B.pair_counts(sessions(spark, tables_dir))


def item_stripes(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Each frequent item with its support and co-items by falling count."""
    return B.item_stripes(sessions(spark, tables_dir), threshold)


def item_stripes_distinct(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The same with each code counted once per session, so that a count over
    the support is a share of sessions; no item lists itself."""
    return B.item_stripes(sessions(spark, tables_dir), threshold, distinct=True)


def recommend_items_for_visitors(
    spark: SparkSession, tables_dir: str, n: int = TOP, threshold: int = THRESHOLD, output_dir: str | None = None,
) -> DataFrame:
    """The ``n`` unseen items that the rules support best for each visitor,
    written as a table and as ``VISITOR<TAB>[[item, confidence], ...]`` lines.
    Anonymous sessions count towards the rules only."""
    baskets = write_table(sessions(spark, tables_dir), result_path(spark, tables_dir, "visitor_baskets", output_dir))
    seen = baskets.where("visitor_id is not null").select("visitor_id", F.explode("items").alias("item"))
    found = write_table(
        B.recommend_unseen(seen, B.rule_confidence(baskets, threshold, ranked=True), "visitor_id", n),
        result_path(spark, tables_dir, "visitor_items", output_dir),
    )
    # JSON pairs of a text and a number: each value is written by itself.
    pair = F.concat(F.lit("["), F.expr("substring(to_json(array(item)), 2, length(to_json(array(item))) - 2)"),
                    F.lit(","), F.col("confidence").cast("string"), F.lit("]"))
    lists = found.groupBy("visitor_id").agg(F.sort_array(F.collect_list(F.struct("rank", pair.alias("pair")))).alias("pairs"))
    lines = lists.select(F.concat(
        F.col("visitor_id").cast("string"), F.lit("\t["), F.array_join("pairs.pair", ","), F.lit("]"),
    ).alias("line"))
    write_text_lines(lines, "line", result_path(spark, tables_dir, "visitor_items_text", output_dir))
    return found


def rule_confidence(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Occurrence-based confidence of every rule with a frequent antecedent."""
    return B.rule_confidence(sessions(spark, tables_dir), threshold)


def rule_confidence_distinct(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Rule confidence with each code counted once per session; no ``A -> A``."""
    return B.rule_confidence(sessions(spark, tables_dir), threshold, distinct=True)


def top_rules_per_item(spark: SparkSession, tables_dir: str, n: int = TOP, threshold: int = THRESHOLD) -> DataFrame:
    """The best ``n`` consequents of every frequent antecedent."""
    return B.top_rules_per_item(rule_confidence(spark, tables_dir, threshold), n)


def top_rules(
    spark: SparkSession, tables_dir: str, n: int = TOP, threshold: int = THRESHOLD, output_dir: str | None = None,
) -> DataFrame:
    """The browsing job: the ``n`` rules of highest confidence, written as a
    result table."""
    ranked = B.top_rules(rule_confidence(spark, tables_dir, threshold), n)
    return write_table(ranked, result_path(spark, tables_dir, "top_rules", output_dir))


def top_rules_distinct(spark: SparkSession, tables_dir: str, n: int = TOP, threshold: int = THRESHOLD) -> DataFrame:
    """The ``n`` best rules when each code counts once per session."""
    return B.top_rules(rule_confidence_distinct(spark, tables_dir, threshold), n)


def best_rule(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The single rule of highest confidence."""
    return B.best_rule(rule_confidence(spark, tables_dir, threshold))


def triple_rule_confidence(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Confidence of ordered code triples, divided by the first code's support."""
    return B.itemset_confidence(sessions(spark, tables_dir), size=3, threshold=threshold)


def item_set_rules(spark: SparkSession, tables_dir: str, n: int = TOP, threshold: int = THRESHOLD) -> DataFrame:
    """What else goes with a whole set of items viewed together: the ``n`` best
    further items of every set of two or more that is in over ``threshold`` sessions
    and in over a thousandth of them all."""
    baskets = stored_once(sessions(spark, tables_dir).select("items"))
    return B.item_set_rules(baskets, max(threshold, baskets.count() // SETS_PER_SESSIONS), n)


def compare_item_suggestions_on_later_sessions(
    spark: SparkSession, tables_dir: str, before: datetime.datetime = LEARNT_BEFORE, n: int = TOP, threshold: int = THRESHOLD,
) -> DataFrame:
    """How many suggested items visitors did view later, for suggestions by rules and
    by plain popularity.

    Both are learnt from the sessions that started before ``before``, anonymous ones
    included, and judged on the visitors who had viewed something by then and viewed
    something new afterwards. Two rows: method, tested (visitors), suggested, hits
    (suggested items among the visitor's new ones) and visitors_hit.
    """
    baskets = stored_once(sessions(spark, tables_dir).select("visitor_id", "items", (
        F.col("started_at") < F.timestamp_seconds(F.lit(before.timestamp()))).alias("early")))
    early = baskets.where("early")
    viewed = baskets.where("visitor_id is not null").select("visitor_id", F.explode("items").alias("item"), "early")
    first = viewed.groupBy("visitor_id", "item").agg(F.max("early").alias("early"))
    known, new = first.where("early").drop("early"), first.where("not early").drop("early")
    new = stored_once(new.join(known, "visitor_id", "left_semi"))
    seen = stored_once(known.join(new, "visitor_id", "left_semi"))
    suggested = {
        "rules": B.recommend_unseen(seen, B.rule_confidence(early, threshold, ranked=True), "visitor_id", n),
        "popular": B.popular_unseen(seen, B.item_support(early), "visitor_id", n),
    }
    found = reduce(DataFrame.unionByName, [
        items.select(F.lit(method).alias("method"), "visitor_id", "item") for method, items in suggested.items()
    ])
    per_visitor = (
        found.join(new.withColumn("_new", F.lit(1)), ["visitor_id", "item"], "left")
        .groupBy("method", "visitor_id").agg(F.count(F.lit(1)).alias("suggested"), F.count("_new").alias("hits"))
    )
    totals = per_visitor.groupBy("method").agg(
        F.sum("suggested").alias("suggested"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("visitors_hit"),
    )
    tested = new.select("visitor_id").distinct().count()
    methods = spark.createDataFrame([(method, tested) for method in suggested], "method string, tested bigint")
    return methods.join(totals, "method", "left").na.fill(0)


def incremental_rule_confidence(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, store_dir: str | None = None,
) -> DataFrame:
    """Merge the sessions into a stored count table one load (UTC day of
    ``loaded_at``) at a time, oldest first, and derive rule confidence from
    the stored counts. Loads already in the store are skipped."""
    store = RuleStore(spark, store_dir or result_path(spark, tables_dir, "rule_store"))
    merge_by_load_day(store, read_table(spark, tables_dir, "browse_sessions"))
    return store.rules(threshold)


# The same results in SQL (DuckDB dialect) over a view ``browse_sessions``.
_BASKETS = r"""
WITH baskets AS (
  SELECT session_id, regexp_extract_all(any_value(items), '[^ \t\r\n]+') AS items
  FROM browse_sessions GROUP BY session_id
), pos AS (
  SELECT session_id, unnest(items) AS item, unnest(range(len(items))) AS i FROM baskets
), supports AS (
  SELECT item, count(*)::BIGINT AS support FROM pos GROUP BY item
), pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*)::BIGINT AS pair_count
  FROM pos a JOIN pos b ON a.session_id = b.session_id AND a.i <> b.i GROUP BY 1, 2
), rules AS (
  SELECT p.antecedent, p.consequent, p.pair_count, s.support,
         p.pair_count::DOUBLE / s.support AS confidence
  FROM pairs p JOIN supports s ON p.antecedent = s.item WHERE s.support > 100
), dbaskets AS (
  SELECT session_id, list_distinct(items) AS items FROM baskets
), dpos AS (
  SELECT session_id, unnest(items) AS item FROM dbaskets
), dsupports AS (
  SELECT item, count(*)::BIGINT AS support FROM dpos GROUP BY item
), drules AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*)::BIGINT AS pair_count,
         any_value(s.support) AS support, count(*)::DOUBLE / any_value(s.support) AS confidence
  FROM dpos a JOIN dpos b ON a.session_id = b.session_id AND a.item <> b.item
  JOIN dsupports s ON s.item = a.item
  WHERE s.support > 100 GROUP BY 1, 2
)
"""

ITEM_SUPPORT_SQL = _BASKETS + "SELECT item, support FROM supports"
FREQUENT_ITEMS_SQL = _BASKETS + "SELECT item, support FROM supports WHERE support > 100"
PAIR_COUNTS_SQL = _BASKETS + "SELECT antecedent, consequent, pair_count FROM pairs"
RULE_CONFIDENCE_SQL = _BASKETS + "SELECT * FROM rules"
RULE_CONFIDENCE_DISTINCT_SQL = _BASKETS + "SELECT * FROM drules"
TOP_RULES_SQL = _BASKETS + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY confidence DESC, antecedent, consequent))::INT AS rank, *
  FROM rules) WHERE rank <= 15"""
TOP_RULES_DISTINCT_SQL = _BASKETS + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY confidence DESC, antecedent, consequent))::INT AS rank, *
  FROM drules) WHERE rank <= 15"""
BEST_RULE_SQL = _BASKETS + """
SELECT antecedent, consequent, pair_count, support, confidence FROM rules
ORDER BY confidence DESC, antecedent, consequent LIMIT 1"""
TOP_RULES_PER_ITEM_SQL = _BASKETS + """
SELECT antecedent, rank, consequent, pair_count, support, confidence FROM (
  SELECT (row_number() OVER (PARTITION BY antecedent ORDER BY confidence DESC, consequent))::INT AS rank, *
  FROM rules) WHERE rank <= 15"""
TRIPLE_RULE_CONFIDENCE_SQL = _BASKETS + """
SELECT [a.item, b.item, c.item] AS items, count(*)::BIGINT AS n, any_value(s.support) AS support,
       count(*)::DOUBLE / any_value(s.support) AS confidence
FROM pos a JOIN pos b ON a.session_id = b.session_id AND a.i <> b.i
JOIN pos c ON c.session_id = a.session_id AND c.i <> a.i AND c.i <> b.i
JOIN supports s ON s.item = a.item
WHERE s.support > 100 GROUP BY a.item, b.item, c.item"""
PARSE_SESSIONS_SQL = r"""
SELECT session_id, any_value(visitor_id) AS visitor_id, any_value(started_at) AS started_at,
       any_value(loaded_at) AS loaded_at,
       regexp_extract_all(any_value(items), '[^ \t\r\n]+') AS items
FROM browse_sessions GROUP BY session_id"""
ITEM_STRIPES_SQL = _BASKETS + """
SELECT s.item, s.support,
       coalesce(list({'item': p.consequent, 'n': p.pair_count} ORDER BY p.pair_count DESC, p.consequent)
                FILTER (WHERE p.consequent IS NOT NULL), []) AS others
FROM supports s LEFT JOIN pairs p ON p.antecedent = s.item
WHERE s.support > 100 GROUP BY s.item, s.support"""
ITEM_STRIPES_DISTINCT_SQL = _BASKETS + """
SELECT s.item, s.support,
       coalesce(list({'item': r.consequent, 'n': r.pair_count} ORDER BY r.pair_count DESC, r.consequent)
                FILTER (WHERE r.consequent IS NOT NULL), []) AS others
FROM dsupports s LEFT JOIN drules r ON r.antecedent = s.item
WHERE s.support > 100 GROUP BY s.item, s.support"""
RECOMMEND_ITEMS_FOR_VISITORS_SQL = _BASKETS + """
, seen AS (
  SELECT DISTINCT visitor_id, item FROM pos
  JOIN (SELECT session_id, any_value(visitor_id) AS visitor_id FROM browse_sessions GROUP BY 1) USING (session_id)
  WHERE visitor_id IS NOT NULL
), options AS (
  SELECT s.visitor_id, r.consequent AS item, r.antecedent, r.confidence,
         row_number() OVER (PARTITION BY s.visitor_id, r.consequent ORDER BY r.confidence DESC, r.antecedent) AS best
  FROM seen s JOIN rules r ON r.antecedent = s.item
  ANTI JOIN seen own ON own.visitor_id = s.visitor_id AND own.item = r.consequent
)
SELECT visitor_id, rank, item, antecedent, confidence FROM (
  SELECT *, (row_number() OVER (PARTITION BY visitor_id ORDER BY confidence DESC, item))::INT AS rank
  FROM options WHERE best = 1) WHERE rank <= 15"""

COMPARE_ITEM_SUGGESTIONS_ON_LATER_SESSIONS_SQL = r"""
WITH baskets AS (
  SELECT session_id, any_value(visitor_id) AS visitor_id, any_value(started_at) < TIMESTAMPTZ '2026-03-25 00:00:00+00' AS early,
         regexp_extract_all(any_value(items), '[^ \t\r\n]+') AS items
  FROM browse_sessions GROUP BY session_id
), pos AS (
  SELECT session_id, visitor_id, early, unnest(items) AS item, unnest(range(len(items))) AS i FROM baskets
), known AS (
  SELECT DISTINCT visitor_id, item FROM pos WHERE early AND visitor_id IS NOT NULL
), fresh AS (
  SELECT DISTINCT visitor_id, item FROM pos WHERE NOT early AND visitor_id IN (SELECT visitor_id FROM known)
  EXCEPT SELECT visitor_id, item FROM known
), seen AS (
  SELECT * FROM known WHERE visitor_id IN (SELECT visitor_id FROM fresh)
), supports AS (
  SELECT item, count(*) AS support FROM pos WHERE early GROUP BY item
), rules AS (
  SELECT a.item AS antecedent, b.item AS item, count(*)::DOUBLE / any_value(s.support) AS confidence
  FROM pos a JOIN pos b ON a.session_id = b.session_id AND a.i <> b.i AND a.early
  JOIN supports s ON s.item = a.item WHERE s.support > 100 GROUP BY 1, 2
), scores AS (
  SELECT 'rules' AS method, visitor_id, r.item, max(confidence) AS score
  FROM seen s JOIN rules r ON r.antecedent = s.item GROUP BY 2, 3
  UNION ALL
  SELECT 'popular', visitor_id, item, support FROM (SELECT DISTINCT visitor_id FROM seen), supports
), suggested AS (
  SELECT s.* FROM scores s ANTI JOIN seen USING (visitor_id, item)
  QUALIFY row_number() OVER (PARTITION BY method, visitor_id ORDER BY score DESC, s.item) <= 15
), hits AS (
  SELECT method, s.visitor_id, f.item FROM suggested s JOIN fresh f USING (visitor_id, item)
)
SELECT method, (SELECT count(DISTINCT visitor_id) FROM fresh) AS tested,
       (SELECT count(*) FROM suggested s WHERE s.method = m.method) AS suggested,
       (SELECT count(*) FROM hits h WHERE h.method = m.method) AS hits,
       (SELECT count(DISTINCT visitor_id) FROM hits h WHERE h.method = m.method) AS visitors_hit
FROM (VALUES ('rules'), ('popular')) m(method)"""
