"""Persons found by shared keys equal those found by comparing all registrations, on made-up people."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchmart.operators.persons import ascii_lower, same_persons


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def smallest_ids(rows):
    parent = {r[0]: r[0] for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    blank = lambda x: x is None or not x.strip(" ")
    for r in rows:
        for s in rows:
            if r[1] is not None and s[1] is not None and one_apart(r[1].lower(), s[1].lower()) and any(not blank(x) and x == y for x, y in zip(r[2:], s[2:])):
                a, b = sorted((top(r[0]), top(s[0])))
                parent[b] = a
    found = {x: top(x) for x in parent}
    counts = Counter(found.values())
    return sorted((x, p, counts[p]) for x, p in found.items())


@pytest.mark.parametrize("few", [0, 10, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_persons_equal_all_pairs(spark, seed, few):
    draw = random.Random(seed)
    rows = [(f"r{draw.randint(0, 250)}", draw.choice([None, *("".join(draw.choices("aAbé", k=draw.randint(0, 5))) for _ in range(20))]),
             draw.choice([None, "", "  ", "x@a.example", "y@a.example", "z@a.example"]), draw.choice([None, "1", "2", "3"])) for _ in range(300)]
    table = spark.createDataFrame([*rows, (None, "aa", "x@a.example", "1")], "id string, name string, email string, phone string")
    found = same_persons(table, "id", ascii_lower("name"), [F.col("email"), F.col("phone")], few)
    assert sorted(map(tuple, found.collect())) == smallest_ids(rows)


def test_transposed_letters_are_two_apart(spark):
    table = spark.createDataFrame([("1", "ab", "x"), ("2", "ba", "x"), ("3", "abc", "y"), ("4", "abd", "y")], "id string, name string, email string")
    found = same_persons(table, "id", F.col("name"), [F.col("email")])
    assert sorted(map(tuple, found.collect())) == [("1", "1", 1), ("2", "2", 1), ("3", "3", 2), ("4", "3", 2)]
    assert same_persons(table.limit(0), "id", F.col("name"), [F.col("email")]).count() == 0
