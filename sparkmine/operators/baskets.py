"""Market-basket analysis: item supports, co-occurrence counts and
association-rule confidence.

A basket is a row with ``items array<string>``. By default counts are of
occurrences: a basket holding a code twice adds 2 to its support and forms
ordered pairs between all distinct positions, so ``(A, A)`` rules exist and a
confidence can exceed 1. ``distinct=True`` reduces every basket to its set of
codes first, which gives the textbook meaning (support = number of baskets).

Rules are ``A -> B`` with ``confidence = pair_count(A, B) / support(A)``. The
support threshold is strict (``support > threshold``) and applies to the
antecedent only; consequents are never pruned.

Plan shape: items and pairs are produced by generators inside the scan stage
and counted with partial (map-side) aggregation, so a popular item or pair
costs one partial row per partition in the shuffle, not one row per
occurrence. The two aggregates meet in one equi-join on the antecedent; the
item side is small, and adaptive execution broadcasts it when its measured
size allows.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.ordinal import with_ordinal
from sparkmine.functions.ranking import top_n, top_n_per_group
from sparkmine.session import stored_once, stored_table

DEFAULT_THRESHOLD = 100
DEFAULT_TOP = 15

# Rules of one antecedent that reach an owner together.
RULES_IN_BLOCK = 32
# Levels of confidence; each begins at the square root of a half of the one before.
LEVELS = 32
# Rules tried at first for each item that an owner is to get, and how many times as
# many are tried next.
RULES_TRIED = 6
MORE_RULES = 16

# Frequent sets that are sent to all tasks; more of them are joined.
SETS_SENT = 100_000
# Item codes that are sent to all tasks to name counted sets; with more, the sets are shuffled.
CODES_SENT = 500_000
# Sets of positions that one task forms and counts, on average.
SETS_IN_TASK = 4_000_000
# Ordered pairs in baskets whose rules one task sorts, on average.
PAIRS_IN_TASK = 2_000_000

RULE_COLUMNS = ["antecedent", "consequent", "pair_count", "support", "confidence"]


def _items(baskets: DataFrame, distinct: bool) -> DataFrame:
    items = F.array_distinct("items") if distinct else F.col("items")
    return baskets.select(items.alias("items"))


def item_support(baskets: DataFrame, distinct: bool = False) -> DataFrame:
    """``(item, support)``: occurrences of each code over all baskets."""
    return (
        _items(baskets, distinct)
        .select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def frequent_items(supports: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Items with support strictly above ``threshold``."""
    return supports.where(F.col("support") > threshold)


def pair_counts(baskets: DataFrame, distinct: bool = False) -> DataFrame:
    """``(antecedent, consequent, pair_count)``: ordered pairs of distinct
    positions within a basket, summed over baskets."""
    return tuple_counts(baskets, 2, distinct).select(
        F.col("items")[0].alias("antecedent"), F.col("items")[1].alias("consequent"), F.col("n").alias("pair_count"),
    )


def tuple_counts(baskets: DataFrame, size: int, distinct: bool = False) -> DataFrame:
    """``(items, n)``: ordered ``size``-tuples of distinct positions within a
    basket, summed over baskets.

    Every set of positions is counted once, with its codes in order; only the
    counts are then listed under each different ordering of the codes. A set of
    positions has ``size!`` orderings, shared evenly by those that differ.
    """
    codes = [f"_c{k}" for k in range(size)]
    ordered = _items(baskets, distinct).select(F.array_sort("items").alias("_rest"), F.lit(1).alias("_times"))
    return (
        _set_counts(ordered, codes).select("_sets", _orderings(codes, codes).alias("_orderings"))
        .select(F.explode("_orderings").alias("items"), _share(size).alias("n"))
    )


def _sets(ordered: DataFrame, codes: list[str]) -> DataFrame:
    """A row with ``codes`` for each set of positions of the sorted arrays ``_rest``, and
    with the other columns of the array."""
    kept = [name for name in ordered.columns if name != "_rest"]
    sets = ordered
    for k, code in enumerate(codes[:-1]):
        sets = sets.select(*kept, *codes[:k], "_rest", F.posexplode("_rest").alias("_at", code)).select(
            *kept, *codes[:k + 1], F.slice("_rest", F.col("_at") + 2, F.size("_rest")).alias("_rest"),
        )
    return sets.select(*kept, *codes[:-1], F.explode("_rest").alias(codes[-1]))


def _set_counts(ordered: DataFrame, codes: list[str]) -> DataFrame:
    """``(*codes, _sets)``: sets of positions of the sorted arrays ``_rest``, each array
    counting ``_times``."""
    return _sets(ordered, codes).groupBy(*codes).agg(F.sum("_times").alias("_sets"))


def _dealt_set_counts(ordered: DataFrame, codes: list[str], firsts: int) -> DataFrame:
    """The same for the sets whose first code is below ``firsts``, without a shuffle of sets.

    For each position of an array, what stands before it is sent to the task of its code,
    which forms and counts all sets that end with this code. That is the square of an
    array's length at most, while its sets grow with a higher power. Where codes rise as
    support falls, the last code of a set is its rarest, so no task gets most of them.
    """
    stored = stored_table(ordered)
    formed = reduce(lambda sets, k: sets * (F.size("_rest") - k) / (k + 1), range(len(codes)), F.lit(1.0))
    total = stored.agg(F.sum(formed)).first()[0] or 0
    parts = max(int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // SETS_IN_TASK))
    before = (
        stored.select("_times", "_rest", F.posexplode("_rest").alias("_at", codes[-1]))
        .where((F.col("_at") >= len(codes) - 1) & (F.col("_rest")[0] < firsts))
        .select("_times", codes[-1], F.slice("_rest", F.lit(1), F.col("_at")).alias("_rest"))
    )
    sets = _sets(before.repartition(parts, codes[-1]), codes[:-1]).where(F.col(codes[0]) < firsts)
    return sets.groupBy(*codes).agg(F.sum("_times").alias("_sets"))


def _orderings(codes: list[str], values: list[str]) -> Column:
    """All different orderings of ``values``, of which two are equal where their ``codes`` are."""
    every = F.array(*[F.array(*order) for order in permutations(values)])
    repeated = reduce(or_, [F.col(a) == F.col(b) for a, b in zip(codes, codes[1:])])
    return F.when(repeated, F.array_distinct(every)).otherwise(every)


def _share(size: int) -> Column:
    """The count of one ordering of a set."""
    return F.col("_sets") * F.expr(f"{factorial(size)} div size(_orderings)")


def rules_from_counts(pairs: DataFrame, supports: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rules from pair counts and item supports: antecedents above the
    threshold, ``confidence = pair_count / support``."""
    frequent = frequent_items(supports, threshold).select(
        F.col("item").alias("antecedent"), "support",
    )
    return pairs.join(frequent, "antecedent").select(
        "antecedent", "consequent", "pair_count", "support",
        F.try_divide(F.col("pair_count").cast("double"), F.col("support")).alias("confidence"),
    )


def rule_confidence(
    baskets: DataFrame, threshold: int = DEFAULT_THRESHOLD, distinct: bool = False, ranked: bool = False,
) -> DataFrame:
    """Every rule ``A -> B`` whose antecedent is frequent.

    ``ranked`` is for callers that go on to sort the rules of each antecedent. The rules
    of an antecedent are then in one task, and the tasks grow in number with the pairs
    in the baskets. Rules take many times less room in a shuffle than in a sort, so
    tasks planned by the size of the shuffle would hold too many.
    """
    pairs, supports = pair_counts(baskets, distinct), item_support(baskets, distinct)
    if ranked:
        codes = F.size("items").cast("long")
        formed = _items(baskets, distinct).agg(F.sum(codes * (codes - 1))).first()[0] or 0
        parts = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), formed // PAIRS_IN_TASK)
        # Spark would deal the pairs anew into as many parts as the supports have, so both get the same number.
        pairs, supports = pairs.repartition(parts, "antecedent"), supports.repartition(parts, "item")
    return rules_from_counts(pairs, supports, threshold)


def item_stripes(baskets: DataFrame, threshold: int = DEFAULT_THRESHOLD, distinct: bool = False) -> DataFrame:
    """Each frequent item with its support and its co-items.

    ``others`` is ``array<struct<item, n>>`` ordered by ``n`` descending, then
    item ascending; it may hold the item itself and may be empty. The array is
    bounded by the number of distinct codes.
    """
    frequent = frequent_items(item_support(baskets, distinct), threshold)
    pairs = pair_counts(baskets, distinct).withColumnRenamed("antecedent", "item")
    entry = F.when(
        F.col("consequent").isNotNull(),
        F.struct(
            (-F.col("pair_count")).alias("k"),
            F.col("consequent").alias("item"),
            F.col("pair_count").alias("n"),
        ),
    )
    grouped = frequent.join(pairs, "item", "left").groupBy("item", "support").agg(
        F.sort_array(F.collect_list(entry)).alias("sorted"),
    )
    return grouped.select(
        "item", "support",
        F.transform("sorted", lambda s: F.struct(s["item"].alias("item"), s["n"].alias("n"))).alias("others"),
    )


def top_rules(rules: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The best ``n`` rules: confidence descending, then antecedent and
    consequent ascending in code-point order."""
    order = [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return top_n(rules, order, n).select("rank", *RULE_COLUMNS)


def best_rule(rules: DataFrame) -> DataFrame:
    """The single best rule, as ranked by :func:`top_rules`."""
    return top_rules(rules, 1).select(*RULE_COLUMNS)


def top_rules_per_item(rules: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The best ``n`` consequents of every antecedent: confidence descending,
    then consequent ascending."""
    order = [F.col("confidence").desc(), F.col("consequent").asc()]
    ranked = top_n_per_group(rules, "antecedent", order, n)
    return ranked.select("antecedent", "rank", "consequent", "pair_count", "support", "confidence")


def _level(confidence: Column) -> Column:
    """0 for the most confident rules. A rule of a later level is less confident than
    any rule of an earlier one."""
    step = F.coalesce(F.floor(-2 * F.log2(confidence)), F.lit(LEVELS))
    return F.least(F.greatest(step, F.lit(0)), F.lit(LEVELS - 1)).cast("int")


def _rules_by_level(blocks: DataFrame) -> DataFrame:
    """For each antecedent ``item``: ``_counts``, its rules up to each level, and
    ``_levels``, the first level of each of its blocks in order."""
    held = blocks.select("item", F.explode("_rules.loss").alias("_loss")).groupBy("item", _level(-F.col("_loss")).alias("_at")).count()
    upto = (
        held.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_upto"))
        .groupBy("item", "_upto").agg(F.sum(F.when(F.col("_at") <= F.col("_upto"), F.col("count")).otherwise(0)).alias("_count"))
    )
    counts = upto.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("_upto", "_count")))["_count"].alias("_counts"))
    return counts.join(blocks.groupBy("item").agg(F.sort_array(F.collect_list("_level")).alias("_levels")), "item")


def _options(own: DataFrame, depths: DataFrame, blocks: DataFrame, levels: DataFrame, owner: str) -> DataFrame:
    """The rules from each owner's items down to the owner's ``_depth``."""
    asked = own.join(depths, owner)
    # Only blocks that some owner needs are shuffled.
    deepest = stored_table(asked.groupBy("item").agg(F.max("_depth").alias("_deepest")))
    needed = blocks.join(deepest, "item").where("_level < _deepest").select("item", "_block", "_rules")
    wanted = asked.join(levels, "item").select(
        owner, "item", "_depth", F.posexplode(F.filter("_levels", lambda level: level < F.col("_depth"))).alias("_block", "_level"),
    )
    return (
        wanted.join(needed, ["item", "_block"])
        .select(owner, F.col("item").alias("antecedent"), "_depth", F.explode("_rules").alias("_rule"))
        .where(_level(-F.col("_rule.loss")) < F.col("_depth"))
        .select(owner, "_rule.item", F.struct("_rule.loss", "antecedent").alias("_best"))
    )


def recommend_unseen(seen: DataFrame, rules: DataFrame, owner: str, n: int = DEFAULT_TOP) -> DataFrame:
    """``(owner, rank, item, antecedent, confidence)``: for each owner the ``n``
    items that it has not seen and that rules from its seen items support best.

    ``seen`` holds ``(owner, item)``. An item counts with its most confident
    rule, the first antecedent on a tie; items rank by confidence, then code.

    Few of the rules that apply to an owner decide its ``n`` items, so the most
    confident are tried first. Rules fall into levels of confidence, and an owner
    takes as many levels as hold :data:`RULES_TRIED` rules for each item it is to get.
    If these lead to ``n`` unseen items, no later level can change them. The other
    owners try again with :data:`MORE_RULES` times as many, at last with all rules.
    """
    own = stored_table(seen.select(owner, "item").distinct())
    order = [F.col("confidence").desc(), F.col("consequent").asc()]
    ranked = rules.select(
        F.col("antecedent").alias("item"), "consequent", "confidence",
        (F.row_number().over(Window.partitionBy("antecedent").orderBy(*order)) - 1).alias("_place"),
    )
    blocks = stored_table(ranked.groupBy("item", F.expr(f"int(_place div {RULES_IN_BLOCK})").alias("_block")).agg(
        F.min(_level(F.col("confidence"))).alias("_level"),
        F.collect_list(F.struct((-F.col("confidence")).alias("loss"), F.col("consequent").alias("item"))).alias("_rules"),
    ))
    levels = stored_table(_rules_by_level(blocks))
    left, tried, parts = own, n * RULES_TRIED, []
    while True:
        # The first levels that hold enough rules, or all levels.
        upto = F.array(*[F.sum(F.col("_counts")[k]) for k in range(LEVELS)])
        depths = stored_table(left.join(levels, "item").groupBy(owner).agg(upto.alias("_upto")).select(
            owner, F.least(F.size(F.filter("_upto", lambda held: held < tried)) + 1, F.lit(LEVELS)).alias("_depth"),
        ))
        best = (
            _options(left, depths, blocks, levels, owner).groupBy(owner, "item").agg(F.min("_best").alias("_best"))
            # Long tables have small files, so Spark would send one whole to all tasks.
            .join(left.hint("merge"), [owner, "item"], "left_anti")
        )
        found = stored_once(top_n_per_group(best, owner, [F.col("_best.loss").asc(), F.col("item").asc()], n))
        short = stored_once(
            depths.where(F.col("_depth") < LEVELS).select(owner).join(found.where(F.col("rank") == n), owner, "left_anti")
        )
        parts.append(found.join(short, owner, "left_anti"))
        if short.isEmpty():
            break
        left, tried = stored_table(left.join(short, owner, "left_semi")), tried * MORE_RULES
    return reduce(DataFrame.unionByName, parts).select(
        owner, F.col("rank").cast("int"), "item", "_best.antecedent", (-F.col("_best.loss")).alias("confidence"),
    )


def popular_unseen(seen: DataFrame, supports: DataFrame, owner: str, n: int = DEFAULT_TOP) -> DataFrame:
    """``(owner, rank, item)``: for each owner the ``n`` items of highest support
    that it has not seen, ties to the first code.

    ``seen`` holds ``(owner, item)``. An owner that has seen ``m`` items finds its
    ``n`` among the first ``n + m`` places of the common ranking, so it asks for
    those places only. The first places are asked for by all owners; adaptive
    execution sees that skew in the join's input and splits it.
    """
    own = seen.select(owner, "item").distinct()
    places = with_ordinal(supports.withColumn("_order", F.struct(-F.col("support"), "item")), "_order", "_place").select("item", "_place")
    asked = own.groupBy(owner).agg(F.count(F.lit(1)).alias("_seen")).select(
        owner, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_seen") + (n - 1))).alias("_place"),
    )
    unseen = asked.join(places, "_place").join(own, [owner, "item"], "left_anti")
    return top_n_per_group(unseen, owner, [F.col("_place").asc()], n).select(owner, F.col("rank").cast("int"), "item")


def _later_codes() -> Column:
    """The codes of the basket ``_all`` that come after the last one of ``items``."""
    return F.filter("_all", lambda code: code > F.element_at("items", -1))


def _holding(grown: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``grown`` whose ``items`` are one of the stored ``sets``. Up to
    :data:`SETS_SENT` sets are sent to all tasks, so that no basket is shuffled."""
    wanted = sets.select("items")
    return grown.join(F.broadcast(wanted) if sets.count() <= SETS_SENT else wanted, "items", "left_semi")


def item_set_rules(baskets: DataFrame, threshold: int = DEFAULT_THRESHOLD, n: int = DEFAULT_TOP) -> DataFrame:
    """``(items, rank, consequent, set_count, support, confidence)``: for every set of
    two or more codes that more than ``threshold`` baskets hold, the ``n`` further
    codes that most often come with the whole set, ties to the first code.

    Pairs are counted among frequent codes only. From then on sets grow by one code a
    round. A round counts each frequent set together with every other code of its
    baskets; these counts are the set's rules, and those above the threshold are the
    frequent sets of the next round. A set is reached once, by adding its codes in
    order, and as its parts are at least as frequent as itself none is missed. Which
    sets a basket holds is found anew for each step, as a basket stored with each of its
    sets would take many times its own size. Null baskets hold nothing.
    """
    whole = baskets.select(F.array_sort(F.array_distinct("items")).alias("_all")).where(F.size("_all") > 1)
    single = stored_once(frequent_items(item_support(baskets, distinct=True), threshold).select(F.array("item").alias("items")))
    first = _holding(whole.select("*", F.explode(F.transform("_all", lambda code: F.array(code))).alias("items")), single)
    second = _holding(
        first.select("_all", F.col("items").alias("_first"), F.explode(F.transform(_later_codes(), lambda code: F.array(code))).alias("items")), single,
    )
    grown = second.select("_all", F.concat("_first", "items").alias("items"))
    sets = stored_once(frequent_items(grown.groupBy("items").agg(F.count(F.lit(1)).alias("support")), threshold))
    rules = []
    while True:
        holders = _holding(grown, sets)
        counts = stored_once(
            holders.select("items", F.explode(F.array_except("_all", "items")).alias("consequent"))
            .groupBy("items", "consequent").agg(F.count(F.lit(1)).alias("set_count"))
        )
        rules.append(top_n_per_group(counts.join(sets, "items"), "items", [F.col("set_count").desc(), F.col("consequent").asc()], n))
        sets = stored_once(
            counts.where((F.col("consequent") > F.element_at("items", -1)) & (F.col("set_count") > threshold))
            .select(F.concat("items", F.array("consequent")).alias("items"), F.col("set_count").alias("support"))
        )
        if sets.isEmpty():
            break
        grown = holders.select("_all", "items", F.explode(_later_codes()).alias("_code")).select("_all", F.concat("items", F.array("_code")).alias("items"))
    return reduce(DataFrame.unionByName, rules).select(
        "items", F.col("rank").cast("int"), "consequent", "set_count", "support",
        F.try_divide(F.col("set_count").cast("double"), F.col("support")).alias("confidence"),
    )


def itemset_confidence(
    baskets: DataFrame, size: int = 2, threshold: int = DEFAULT_THRESHOLD, distinct: bool = False,
) -> DataFrame:
    """Ordered ``size``-tuples of distinct positions, counted over baskets and
    divided by the support of the tuple's first code.

    At size 3 this is the rule ``A -> {B, C}`` listed once per ordering of
    ``B`` and ``C``. Work grows with basket length to the power ``size``.

    Codes are replaced by numbers that rise as support falls. The first number of a
    sorted set then tells whether the set holds a frequent code at all, and sets
    without one are never built. Null baskets hold nothing.
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    numbered = with_ordinal(
        item_support(baskets, distinct).withColumn("_order", F.struct(-F.col("support"), "item")), "_order", "_code",
    ).select("item", "support", "_code")
    known, frequent = numbered.agg(F.count(F.lit(1)), F.count_if(F.col("support") > threshold)).first()

    whole = _items(baskets, distinct).where(F.size("items") >= size).groupBy("items").agg(F.count(F.lit(1)).alias("_times"))
    content = F.unhex(F.sha2(F.to_json("items"), 256)).alias("_content")
    ordered = (
        whole.select("_times", content, F.explode("items").alias("item")).join(numbered, "item")
        .groupBy("_content", "_times").agg(F.sort_array(F.collect_list("_code")).alias("_rest"))
    )
    codes, values = [f"_c{k}" for k in range(size)], [f"_v{k}" for k in range(size)]
    sets = _dealt_set_counts(ordered, codes, frequent)
    for code, value in zip(codes, values):
        named = numbered.select(F.col("_code").alias(code), F.struct("item", "support").alias(value))
        # Spark takes the counted sets for a small table, as the stored baskets are one.
        sets = sets.join(F.broadcast(named) if known <= CODES_SENT else named.hint("merge"), code)
    return (
        sets.select("_sets", _orderings(codes, values).alias("_orderings"))
        .select(F.explode("_orderings").alias("_tuple"), _share(size).alias("n"))
        .select(F.col("_tuple.item").alias("items"), "n", F.col("_tuple")[0]["support"].alias("support"))
        .where(F.col("support") > threshold)
        .withColumn("confidence", F.try_divide(F.col("n").cast("double"), F.col("support")))
    )
