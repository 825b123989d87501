"""Fingerprints and their groups against plain versions, on made-up texts and numbers."""

import random
import re

import numpy as np
import pytest
import xxhash

from sparkmine.llm.components import connected_components
from sparkmine.llm.fingerprints import GrayIndex, document_fingerprints, fingerprint_groups, gray_rank, near_links

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def plain_groups(ids, fingerprints):
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if one == group[a] else one for one in group]
    return [min(doc_id for doc_id, other in zip(ids, group) if other == one) for one in group]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "The the River, é straße ＡＢ x y 42 Stone".split(" ")
    texts = [None, "", " \n\t", "One", "one  two", "ONE two\vthree", "Ä ä", " ", "a" * 3000, " ".join(rng.choices(words, k=30000))]
    for _ in range(40):
        base = [f"{rng.choice(words)}{rng.randint(0, 99)}" for _ in range(rng.randint(3, 400))]
        for _ in range(3):
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
            base[rng.randrange(len(base))] = "changed"
    return [(at * 3 + 1, text, None) for at, text in enumerate(texts)] + [(7, texts[20], "x"), (7, texts[20], "x")]


def test_groups_match_all_pairs(spark, rows):
    found = fingerprint_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    wanted = [plain_fingerprint(text) for _, text, _ in rows]
    components = plain_groups([row[0] for row in rows], wanted)
    expected = sorted((row[0], one, group) for row, one, group in zip(rows, wanted, components))
    assert sorted((row["doc_id"], row["fingerprint"] % (1 << 64), row["component_id"]) for row in found) == expected
    assert len(set(components)) < len(rows) - 20


def test_hex_digits(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {(row["doc_id"], row["fingerprint"]) for row in document_fingerprints(spark, scratch_dir).collect()}
    assert found == {(row[0], f"{plain_fingerprint(row[1]):016x}") for row in rows}


def test_no_documents(spark):
    assert fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    without_id = fingerprint_groups(spark.createDataFrame([(None, "a b c", None)], SCHEMA)).collect()
    assert [(row["doc_id"], row["component_id"]) for row in without_id] == [(None, None)]


def crowded(draw, number):
    """Fingerprints of which many differ in a few low bits only."""
    some = draw.integers(0, 1 << 64, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 14, (4, number)).astype(np.uint64)
    far = np.uint64(1) << draw.integers(0, 64, number).astype(np.uint64)
    return np.unique(some[draw.integers(0, 3, number)] ^ np.bitwise_or.reduce(flips) ^ np.where(draw.random(number) < 0.3, far, 0).astype(np.uint64))


def test_divided_nodes_lose_no_link(spark):
    fingerprints = crowded(np.random.default_rng(9), 900)
    table = spark.createDataFrame([(int(one.view(np.int64)),) for one in fingerprints], "fingerprint long")
    names = [int(one) for one in fingerprints.view(np.int64)]
    expected = plain_groups(names, fingerprints.tolist())
    # Small nodes, so that the upper levels divide several times.
    found = {row["node"]: row["component"] for row in connected_components(near_links(table, 2, most=20)).collect()}
    assert [found.get(one, one) for one in names] == expected


def test_the_index_finds_all_near_pairs_and_passes_by_others():
    draw = np.random.default_rng(2)
    fingerprints = crowded(draw, 700)
    index = GrayIndex(fingerprints)
    assert (np.diff(gray_rank(index.fingerprints).astype(object)) > 0).all()
    apart = np.bitwise_count(fingerprints[:, None] ^ index.fingerprints)
    for limit in (0, 2, 5):
        pairs = {(int(a), int(b)) for found in index.within(fingerprints, limit) for a, b in zip(*found)}
        assert pairs == set(zip(*(side.tolist() for side in np.nonzero(apart <= limit))))
