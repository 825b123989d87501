import json
import os

import pyarrow as pa
import pytest

# The small graph: the last two lines have no tab; the very last has two spaces.
TOY = "1\t7,8,10,13\n2\t4,100\n3\t7,8,10\n4\t2\n7\t1,3\n8\t1,3\n10\t1,3\n13\t1\n100\t2\n99\n98  5\n"


def test_parse_rules(spark):
    # Made-up adjacency lines covering every parse rule.
    raw = ["5\t1, 2,,3,\r", "6", "7\t", " 8\t9", "x\t1", "-1\t2", "9\t1,a", "", "#c", "\t3",
           "10\t99999999999999999999", "11\t2\t3", "012\t4"]
    df = spark.createDataFrame(list(enumerate(raw)), "line_id long, line string")
    from sparkmine.sources.parsers import parse_friend_lists
    valid, invalid = parse_friend_lists(df)
    got = {r.line_id: (r.user, list(r.friends)) for r in valid.collect()}
    assert got == {0: (5, [1, 2, 3]), 1: (6, []), 2: (7, []), 3: (8, [9]), 12: (12, [4])}
    assert sorted(r.line_id for r in invalid.collect()) == [4, 5, 6, 7, 8, 9, 10, 11]
