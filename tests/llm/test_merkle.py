"""Merkle manifests against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wharfline.llm.merkle import folded_root, manifest, proof_digest, row_digest

SCHEMA = "id long, source string, text string, root_ string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def top_and_proofs(leaves):
    """A tree's top and, per leaf, the digests beside it on each level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 3] for i in range(0, len(leaves), 3)]
    top, above = top_and_proofs([h(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def brute_force(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, h(*map(value, r[:3])))):
        trees.setdefault(row[1], []).append((row, h(*map(value, row[:3]))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [top_and_proofs([leaf for _, leaf in trees[name]]) for name in names]
    root, above = top_and_proofs([top for top, _ in built])
    return sorted(
        (repr(row[0]), leaf, top, root, h(*[a + b for a, b in proof + up]))
        for name, (top, proofs), up in zip(names, built, above)
        for (row, leaf), proof in zip(trees[name], proofs)
    )


CASES = {
    "one source of many rows": [(i, "busy", f"text {i % 7}", "x") for i in range(100)] + [(i, f"s{i}", "é\n", None) for i in range(200, 211)],
    "nulls and repeated rows": [(1, None, None, None)] * 5 + [(None, "", "", ""), (None, "", "a", ""), (3, "", "", ""), (4, "Ü", "x" * 100_000, "")],
    "one row": [(1, "a", "b", "c")],
    "four sources of one row": [(i, f"s{i}", "t", None) for i in range(4)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_manifest_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", row_digest(F.col("id"), F.col("source"), F.col("text")))
    got = manifest(docs, "source", "id", "digest").withColumn("folded", folded_root(F.col("digest"))).withColumn("proof", proof_digest()).collect()
    assert sorted((repr(r.id), r.digest, r.subroot, r.root, r.proof) for r in got) == brute_force(rows)
    assert all(r.folded == r.root for r in got)


def test_changed_row_is_found(spark):
    docs = spark.createDataFrame(CASES["one source of many rows"], SCHEMA).withColumn("digest", row_digest(F.col("id"), F.col("text")))
    found = F.when(F.col("id") == 42, row_digest(F.col("id"), F.lit("changed"))).otherwise(F.col("digest"))
    got = manifest(docs, "source", "id", "digest").where(folded_root(found) != F.col("root"))
    assert [r.id for r in got.collect()] == [42]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("digest", row_digest(F.col("id")))
    assert manifest(docs, "source", "id", "digest").count() == 0


def test_columns_named_like_those_of_the_tree(spark):
    docs = spark.createDataFrame([(i, "a", i, i, i, i) for i in range(5)], "key long, tree string, size int, place int, node int, s0 int")
    got = manifest(docs.withColumn("digest", row_digest(F.col("key"))), "tree", "key", "digest")
    assert sorted(r.s0 for r in got.collect()) == [0, 1, 2, 3, 4]
