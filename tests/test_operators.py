"""Operators against brute-force versions on small made-up rows, odd rows included."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wharfline.operators.graph import connected_labels
from wharfline.operators.joins import lookup_join
from wharfline.operators.keys import number_rows
from wharfline.operators.windows import moving_avg


def test_keys_equal_row_number_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.choice([1, 2, None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    keyed, n = number_rows(df, "key", ["k", "v"], unique_order=False, partitions=5)
    got = sorted((r.key, r.k, r.v) for r in keyed.collect())
    assert n == 300 and [g[0] for g in got] == list(range(1, 301))
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))
    assert [(g[1], g[2]) for g in got] == order


def test_keys_start_and_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    keyed, n = number_rows(df, "key", ["k"], start=10)
    assert n == 0 and keyed.count() == 0
    keyed, n = number_rows(spark.createDataFrame([("x",), ("y",)], "k string"), "key", ["k"], start=10, partitions=16)
    assert sorted(r.key for r in keyed.collect()) == [10, 11]


# With 150 ranges for 200 rows, many frames reach over more than one border.
@pytest.mark.parametrize("ranges", [None, 150])
def test_moving_average_matches_a_window_per_partition(spark, ranges):
    rnd = random.Random(3)
    rows = [(rnd.choice(["KG", "LB", None]), i, rnd.choice([None, 1.0, 2.5, 7.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "p string, o int, v double")
    got = {r.o: r.avg3 for r in moving_avg(df, ["p"], ["o"], "v", "avg3", ranges=ranges).collect()}
    pdf = pd.DataFrame(rows, columns=["p", "o", "v"]).sort_values("o")
    for _, g in pdf.groupby(pdf["p"].fillna("<null>")):
        expected = g["v"].rolling(3, min_periods=1).mean()
        for o, e in zip(g["o"], expected):
            assert (pd.isna(e) and got[o] is None) or abs(got[o] - e) < 1e-9


def test_lookup_join_keeps_every_row(spark):
    fact = spark.createDataFrame([("hot",)] * 500 + [("cold",), (None,), ("missing",)], "k string")
    dim = spark.createDataFrame([("hot", 1), ("cold", 2)], "nk string, key long")
    out = lookup_join(fact, dim, "k", "nk", "key", "fk")
    counts = {r.fk: r["count"] for r in out.groupBy("fk").count().collect()}
    assert counts == {1: 500, 2: 1, None: 2}


def test_connected_labels_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [(f"n{i:03d}", rnd.choice(["a", "b", "c", None]), rnd.randint(0, 40)) for i in range(120)]
    df = spark.createDataFrame(nodes, "id string, g1 string, g2 int")
    labels = {r.node: r.label for r in connected_labels(df, "id", [[F.col("g1")], [F.col("g2")]]).collect()}
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if (a[1] is not None and a[1] == b[1]) or a[2] == b[2]:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n[0]), []).append(n[0])
    for members in groups.values():
        assert {labels[m] for m in members} == {min(members)}
