"""Fingerprints and their groups, against direct computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from wharfline.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def test_fingerprints():
    for text in ["", None, "One", "one TWO", "a b c d e f g", " É x\ty\x0bz ß ", "w " * 70_000 + "end"]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_of_documents(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows += [(5000, None), (5001, ""), (5002, "  "), (5003, "x y z"), (5004, "X  y\nz")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.bits % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints)


@pytest.mark.parametrize("split", [20_000, 8])
def test_links_reach_all_close_entries(spark, split):
    rnd = random.Random(3)
    prints = {}
    for cluster in range(12):
        base = rnd.getrandbits(64) if cluster else 0
        for _ in range(40):
            prints[len(prints)] = base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(7)))
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    entries = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()], "node long, bits long")
    links = near_links(entries, split_entries=split).collect()
    root = {i: i for i in prints}
    for _ in range(len(prints)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == components(prints)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x", 1), (1, "A b  c d", None, 2), (None, "a b c d", "x", 3), (2, None, "x", 4), (4, "", "x", 5), (9, "other words here", "x", 6)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, repeated string, bits int"))
    assert sorted(r.bits for r in kept.collect()) == [2, 3, 4, 6]
    assert kept.columns == ["doc_id", "text", "repeated", "bits"]
    assert keep_one_per_group(kept.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (2, "A b c d"), (3, "other words here"), (3, "and a second text"), (None, "x y z"), (None, "x y z")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "x y z"), (0, "x y z"), (1, "a b c d"), (3, "and a second text"), (3, "other words here")]
