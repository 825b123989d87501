"""The document operators against plain versions, on texts made up for the tests."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm import (
    decontamination,
    direct_codes,
    language_id,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    sharding,
    token_counts,
)
from sparkmine.llm.components import connected_components

WORDS = "_vocabulary_ the of and river Stone, walks. over under light's 42 été straße!! \n".split(" ")
SCHEMA = "doc_id long, text string, lang string, score string, _key string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words):
    return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 300) if rng.random() < 0.7 else ''}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Null ids, texts and languages, empty and long texts, repeated rows."""
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "<|endoftext|> a  b", "x" * 5000, prose(rng, 20000), prose(rng, 300)]
    rows = [(at, text, "en" if at % 2 else None, "kept", None) for at, text in enumerate(texts)]
    rows += [(100 + at, prose(rng, rng.randint(1, 80)), "en", "kept", "k") for at in range(40)]
    return rows + [rows[7], rows[7], (None, texts[7], None, None, None), (50, texts[7], "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(texts, name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [one.ids for one in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_segments_hold_the_library_ids(spark, docs, rows):
    segments = direct_codes.write_token_segments(docs, vocabulary("word_bpe_49k.json"))
    found = sorted(direct_codes.read_documents(segments).collect(), key=lambda row: row["start"])
    ids = encoded([row[1] for row in rows], "word_bpe_49k.json")
    expected = Counter((row[0], len(one) + 1, crc([*one, 1])) for row, one in zip(rows, ids))
    assert Counter((row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in found) == expected
    assert [row["start"] for row in found] == [0, *np.cumsum([row["n_tokens"] for row in found])[:-1]]
    order = [-1 if row["doc_id"] is None else row["doc_id"] for row in found]
    assert order == sorted(order)
    assert direct_codes.read_documents(direct_codes.write_token_segments(nothing(spark), vocabulary("word_bpe_49k.json"))).count() == 0


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).integers(0, 70000, 3000).astype("<u4")
    ids[::3] %= 200
    segment = direct_codes.Segment(direct_codes.encode_segment([4, None], [10, 3000], ids))
    assert [segment.token(at) for at in range(3000)] == ids.tolist() == segment.all_tokens().tolist()


def test_token_counts_match_the_library(spark, docs, rows):
    found = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"))
    sizes = [len(ids) for ids in encoded([row[1] for row in rows], "byte_bpe_50k.json")]
    expected = Counter((row[0], len((row[1] or "").encode()), size, size > 1024) for row, size in zip(rows, sizes))
    assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(nothing(spark), vocabulary("byte_bpe_50k.json")).count() == 0


def test_merging_matches_the_library_on_mixed_characters():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "aaaa", "É", "é", "İ.", "Σ", "don't", "'ll", "1", "漢字", "🙂", "...", "<|endoftext|>", "　"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    counter = token_counts.TokenCounter(vocabulary("byte_bpe_50k.json"))
    assert counter.count(texts) == [len(ids) for ids in encoded(texts, "byte_bpe_50k.json")]


def test_packing_cuts_every_token_once(spark, docs, rows):
    packed = packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    ids = [[*one, 1] for one in encoded([row[1] for row in rows], "word_bpe_49k.json")]
    assert sum(row["length"] for row in packed) == sum(map(len, ids))
    expected = Counter()
    for row, one in zip(rows, ids):
        start = 0
        for length in packing.binary_lengths(len(one), 2048):
            expected[row[0], start, np.array(one[start:start + length], dtype="<u4").tobytes()] += 1
            start += length
    assert Counter((row["doc_id"], row["start"], bytes(row["ids"])) for row in packed) == expected
    by_id = sorted(packed, key=lambda row: row["sequence_id"])
    assert [row["sequence_id"] for row in by_id] == list(range(len(packed)))
    assert [row["length"] for row in by_id] == sorted((row["length"] for row in packed), reverse=True)
    assert packing.pack_documents(nothing(spark), vocabulary("word_bpe_49k.json")).count() == 0


def test_a_new_shard_takes_documents_only_into_itself(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")).union(docs.select("doc_id", "text"))
    found = sharding.assign_shards(many, sharding.shard_tree(2, 3, 4)).collect()
    assert all(row["grown_shard"] in (row["shard"], 24) for row in found)
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(slots) == list(range(24))
    assert all(sorted(some) == list(range(len(some))) and 130 < len(some) < 300 for some in slots.values())


def test_languages_of_unseen_texts(spark, docs):
    # Two made-up languages with words of their own.
    rng = random.Random(2)
    kinds = {"aa": ["kala", "miko", "tuno", "lapi"], "bb": ["wrsch", "thrft", "glmps", "strng"]}
    rows = [(at, " ".join(rng.choices(kinds[lang], k=40)), lang) for at in range(400) for lang in [("aa", "bb")[at % 2]]]
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, network = language_id.learn_languages(taught)
    found = language_id.identify_languages(taught, languages, network).where(language_id.held_out(F.col("doc_id"))).collect()
    assert len(found) > 50
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 0.98 * len(found)
    odd = {row["doc_id"]: row for row in language_id.identify_languages(docs, languages, network).collect()}
    assert all((odd[at]["lang_pred"], odd[at]["score"]) == ("und", 0.0) for at in (0, 1, 2))
    assert all(0 <= row["score"] <= 1 for row in odd.values())
    unlabelled = language_id.learn_languages(taught.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang_pred"] for row in language_id.identify_languages(taught, *unlabelled).collect()} == {"und"}


def test_repeated_passages_keep_their_first_place(spark, docs):
    rng = random.Random(8)

    def lines(number):
        return "".join(f"{' '.join(str(rng.random()) for _ in range(8))}.\n" for _ in range(number))

    passage, own = lines(12), [lines(6) for _ in range(9)]
    rows = [(at, own[at] + passage + own[at + 3], "x") for at in range(3)] + [(9, own[8], "x"), (None, None, None)]
    found = {row["doc_id"]: row for row in line_dedup.remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id long, text string, removed_bytes string"),
    ).collect()}
    assert found[0]["text"] == rows[0][1] and found[9]["text"] == rows[3][1] and found[None]["text"] is None
    for at in (1, 2):
        assert found[at]["removed_bytes"] > len(passage) / 2
        assert found[at]["text"].startswith(own[at]) and found[at]["text"].endswith(own[at + 3])
    assert line_dedup.remove_repeated_chunks(docs).count() == docs.count()
    assert line_dedup.remove_repeated_chunks(nothing(spark)).count() == 0


def test_every_passage_of_fifty_words_is_removed(spark):
    # Made-up words without lines or clauses, as passages stand inside running text.
    rng = random.Random(12)

    def words(number):
        return "".join(f"w{rng.randint(0, 10 ** 9)} " for _ in range(number))

    rows, expected = [], {}
    for at in range(0, 120, 3):
        passage, own = words(50 + at % 40), [words(rng.randint(0, 70)) for _ in range(6)]
        # The first document shares only a part of the passage with the others.
        part = " ".join(passage.split(" ")[:25]) + " "
        for place, middle in enumerate((part, passage, passage)):
            rows.append((at + place, own[place] + middle + own[place + 3]))
            expected[at + place] = rows[-1][1] if place < 2 else own[place] + own[place + 3]
    rows += [(501, f" {rows[1][1]}\n"), (502, " \n")]
    expected |= {501: "", 502: " \n"}
    line = " ".join(f"w{at}" for at in range(30)) + " "
    rows.append((503, line * 9))
    found = {row["doc_id"]: row["text"] for row in line_dedup.remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
    ).collect()}
    repeating = found.pop(503)
    assert repeating.startswith(line) and len(repeating.split()) < 80
    assert found == expected


def test_benchmark_passages_with_changed_words(spark, docs):
    rng = random.Random(4)
    words = [f"w{rng.randint(0, 10 ** 6)}" for _ in range(60)]
    changed = [word if at % 9 else "other" for at, word in enumerate(words[:40])]
    rows = [(1, f"before it {' '.join(words)}!"), (2, "A b " + " ".join(changed).upper()), (3, " ".join(words[:8])), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").union(docs.select(F.col("doc_id") + 1000, "text"))
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    found = decontamination.find_passages(texts, items).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, 7), (2, 7)}
    assert next(row for row in found if row["doc_id"] == 1)["equal"] == 60
    assert decontamination.drop_contaminated(texts, items).count() == texts.count() - 2
    assert decontamination.find_passages(nothing(spark), items).count() == 0


def test_changes_near_the_ends_keep_a_passage_whole(spark):
    words = [f"w{at}" for at in range(15)]
    rows = [(at, " ".join(["before", *words[:at], "other", *words[at + 1:], "after"])) for at in range(15)]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"),
    ).collect()
    assert sorted((row["doc_id"], row["start"], row["length"], row["equal"]) for row in found) == [(at, 1, 15, 14) for at in range(15)]


def test_short_items_are_found_whole(spark):
    # Items of 1 to 12 words, each in a text of its own with every single word changed in turn.
    items = {size: [f"i{size}w{at}" for at in range(size)] for size in range(1, 13)}
    rows = [(100 * size, " ".join(["before", *words, "after", *words])) for size, words in items.items()]
    rows += [(100 * size + at + 1, " ".join([*words[:at], "other", *words[at + 1:]])) for size, words in items.items() for at in range(size)]
    texts = spark.createDataFrame([*rows, (1, None), (2, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    found = decontamination.find_passages(texts, benchmark).collect()
    want = {(doc_id, doc_id // 100) for doc_id, _ in rows if doc_id % 100 == 0 or doc_id >= 800}
    assert len(found) == len(want) and {(row["doc_id"], row["item_id"]) for row in found} == want
    assert {row["doc_id"] for row in decontamination.drop_contaminated(texts, benchmark).collect()} == (
        {doc_id for doc_id, _ in rows} | {1, 2}) - {doc_id for doc_id, _ in want}


def test_an_empty_benchmark_leaves_all_documents(spark):
    texts = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(texts, benchmark).count() == 0
    assert decontamination.drop_contaminated(texts, benchmark).count() == 2


def test_a_mask_fits_every_passage():
    # A run of 26 words or more parts into two of 13 or more, of which one has the share as well.
    for size in range(decontamination.SHORT_WORDS, 26):
        changed = np.array(list(combinations(range(size), size // 5)))
        hit = np.zeros(len(changed), dtype=bool)
        for mask in decontamination.item_masks(size):
            for place in range(size - len(mask) + 1):
                used = np.zeros(size, dtype=bool)
                used[place:place + len(mask)] = [one == "1" for one in mask]
                hit |= ~used[changed].any(axis=1)
        assert hit.all()


def test_the_longest_run_matches_all_runs():
    rng = np.random.default_rng(7)
    for size in range(30):
        for _ in range(30):
            equal = rng.random(size) < 0.75
            start, end = decontamination.longest_run(equal)
            assert 5 * equal[start:end].sum() >= 4 * (end - start)
            assert end - start == max(b - a for a in range(size + 1) for b in range(a, size + 1) if 5 * equal[a:b].sum() >= 4 * (b - a))


def test_license_notices(spark, docs):
    notice = licenses.LICENSE_TEXTS["MIT"][0].replace(" to deal", "\nto deal")
    rows = [(1, f"Some words\n\n{notice}\n\nmore"), (2, "a\nReleased under the  MIT license\nb"), (3, "under the river"), (4, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["license"]) for row in found} == {(1, "MIT"), (2, "MIT")}
    assert all(0.8 <= row["score"] <= 1 for row in found)
    assert licenses.scan_licenses(docs).count() == 0


def test_license_headers_in_comments_and_unbroken_texts(spark):
    def wrapped(text, mark):
        words = text.split(" ")
        return "\n".join(f"{mark} {' '.join(words[at:at + 10])}" for at in range(0, len(words), 10))

    apache, gpl = licenses.LICENSE_TEXTS["Apache-2.0"], licenses.LICENSE_TEXTS["GPL-3.0"][0]
    code = "\nimport os\nfor name in os.listdir(folder):\n    print(name, len(name), name.upper(), sep=separator)\n" * 3
    rows = [
        ("Apache-2.0", f"/*\n{wrapped(apache[0], ' *')}\n *\n{wrapped(apache[1], ' *')}\n */{code}"),
        ("Apache-2.0", wrapped(" ".join(apache), "#") + code),
        ("GPL-3.0", f"# A tool\n#\n{wrapped(gpl, '#')}\n#\n{wrapped(licenses.LICENSE_RESTS['GPL-3.0'][0], '#')}{code}"),
        *((name, wrapped(licenses.whole_text(name, rest), "")) for name in ("MIT", "BSD", "ISC") for rest in licenses.LICENSE_RESTS[name]),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([(at, text) for at, (_, text) in enumerate(rows)], "doc_id long, text string"))
    assert {(row["doc_id"], row["license"]) for row in found.collect()} == {(at, name) for at, (name, _) in enumerate(rows)}


def test_alike_licenses_are_told_apart(spark):
    grant = (
        "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public License as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    rows = [
        ("AGPL-3.0", grant.format("program", "Affero General", 3)), ("GPL-3.0", grant.format("program", "General", 3)),
        ("GPL-2.0", grant.format("program", "General", 2)), ("LGPL-3.0", grant.format("library", "Lesser General", 3)),
        ("LGPL-2.1", grant.format("library", "Lesser General", 2.1)),
        *((name, text) for name in ("Zlib", "BSL-1.0", "Unlicense", "EPL-2.0") for text in licenses.LICENSE_TEXTS[name]),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([(at, text) for at, (_, text) in enumerate(rows)], "doc_id long, text string"))
    assert {(row["doc_id"], row["license"]) for row in found.collect()} == {(at, name) for at, (name, _) in enumerate(rows)}


def plain_groups(rows, width=5, similarity=80):
    sets = []
    for _, text, *_ in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                group = [group[b] if one == group[a] else one for one in group]
    least = {}
    for (doc_id, *_), one in zip(rows, group):
        least[one] = min(least.get(one, doc_id), doc_id)
    return Counter((row[0], len(some), least[one]) for row, some, one in zip(rows, sets, group))


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    rng = random.Random(6)
    rows = [row[:2] for row in rows if row[0] is not None]
    base = prose(rng, 120).split(" ")
    for at in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        rows.append((1000 + at, " ".join(copy)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == plain_groups(rows)
    assert near_duplicates.near_duplicate_groups(nothing(spark)).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(4)
    for size in (0, 1, 40, 3000):
        common, one, other = (np.unique(draw.integers(0, 1 << 64, count, dtype=np.uint64)) for count in (size, size // 9, 7))
        a, b = np.union1d(common, one), np.union1d(common, other)
        bits = np.bitwise_count((near_duplicates.sketch(a) ^ near_duplicates.sketch(b)).view(np.uint64)).sum()
        assert 0 < bits <= len(np.setxor1d(a, b))
    assert (near_duplicates.sketch(a) == near_duplicates.sketch(a[::-1])).all()


def test_components_of_chains_and_stars(spark):
    links = [(at, at + 1) for at in range(40)] + [(100, at) for at in range(101, 160)] + [(7, 7), (500, 500)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(at, 0) for at in range(41)} | {(at, 100) for at in range(100, 160)}
