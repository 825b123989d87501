"""Every stage and the whole pipeline on made-up documents with odd rows and columns
that bear the names of results."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkmine.llm.decontamination import drop_benchmark_documents
from sparkmine.llm.language_id import keep_known_languages
from sparkmine.llm.line_dedup import drop_repeated_chunks
from sparkmine.llm.near_duplicates import keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int, removed_bytes long, row string, _key string"


def row(doc_id, text, lang="aa"):
    return (doc_id, text, lang, "own score", 5, 777, None, "own key")


def prose(rng, number, letters="aeioulmn"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(number))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = {f"own {at}": row(at, prose(rng, rng.randint(90, 160), ("aeioulmn", "tskrpwzd")[at % 2]), ("aa", "bb")[at % 2]) for at in range(300)}
    passage, item = prose(rng, 60), prose(rng, 30)
    base = prose(rng, 200).split(" ")
    near = [word if at != 100 else "miliona" for at, word in enumerate(base)]
    rows |= {
        "first": row(1000, f"{prose(rng, 90)} {passage} {prose(rng, 90)}"), "second": row(1001, f"{prose(rng, 90)} {passage} {prose(rng, 90)}"),
        "base": row(1010, " ".join(base)), "near": row(1011, " ".join(near)), "same id": row(1011, prose(rng, 100)),
        "leak": row(1020, f"{prose(rng, 50)} {item} {prose(rng, 50)}"),
        "null": row(1030, None, None), "empty": row(1031, ""), "blank": row(1032, " \n"), "digits": row(1033, "1 2 3"),
        "without id": row(None, prose(rng, 80), None),
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(rows.values()), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, passage


def changes(spark, stage, tables, rows):
    """The names of the rows that a stage drops, and the new texts of those it alters."""
    docs = spark.createDataFrame(list(rows.values()), SCHEMA).repartition(3)
    kept = stage(spark, docs, tables[0])
    assert kept.schema == docs.schema
    left = {tuple(one) for one in kept.collect()}
    rest = {(one[0], *one[2:]): one[1] for one in left - set(rows.values())}
    gone = {name for name, one in rows.items() if one not in left}
    return {name for name in gone if (rows[name][0], *rows[name][2:]) not in rest}, {
        name: rest[(rows[name][0], *rows[name][2:])] for name in gone if (rows[name][0], *rows[name][2:]) in rest
    }


def test_language(spark, tables):
    gone, altered = changes(spark, keep_known_languages, tables, tables[1])
    assert gone == {"null", "empty", "blank", "digits"} and not altered


def test_repeated_lines(spark, tables):
    gone, altered = changes(spark, drop_repeated_chunks, tables, {name: one for name, one in tables[1].items() if name != "near"})
    assert not gone and altered == {"second": tables[1]["second"][1].replace(tables[2] + " ", "")}


def test_near_duplicates(spark, tables):
    assert changes(spark, keep_one_of_each_group, tables, tables[1]) == ({"near"}, {})


def test_benchmarks(spark, tables):
    assert changes(spark, drop_benchmark_documents, tables, tables[1]) == ({"leak"}, {})


def test_the_whole_pipeline(spark, tables):
    folder, rows, passage = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {}
    for one in sorted(packed, key=lambda one: one["start"]):
        found.setdefault(one["doc_id"], []).append(bytes(one["ids"]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def ids(text):
        return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4").tobytes()

    for name in ("first", "base", "without id", "own 7", "own 8"):
        assert b"".join(found[rows[name][0]]) == ids(rows[name][1])
    assert b"".join(found[1001]) == ids(rows["second"][1].replace(passage + " ", ""))
    assert not {1020, 1030, 1031, 1032, 1033} & set(found)
    assert len([doc_id for doc_id in found if doc_id is not None and doc_id < 300]) == 300


def test_without_documents(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    docs.where(F.lit(False)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables[0]}/benchmark.parquet").limit(0).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
