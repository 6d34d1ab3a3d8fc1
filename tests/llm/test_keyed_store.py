"""The keyed store gives back every document's ids, and nothing for other keys."""

import os

import numpy as np
from tokenizers import Tokenizer

from wharfline.llm.common import shared_path
from wharfline.llm.keyed_store import KeyedStore, PerfectHash


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000))
    hashed = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
    assert sorted(hashed.slots(keys).tolist()) == list(range(len(keys)))


def test_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    rows = [tuple(r) for r in docs] + [(10_000, None), (10_001, ""), (-5, "é " * 60_000), (None, "no key"), (None, "")]
    store = KeyedStore.write(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), shared_path(spark, "store-test"), shard_ids=20_000)
    got = {r.key: r for r in store.get(spark.createDataFrame([(r[0],) for r in rows] + [(77_777,), (-1,)], "k long")).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    before = sum(len(tokenizer.encode(t).ids) + 1 for k, t in rows if k is None)
    assert got.keys() == {k for k, _ in rows if k is not None}
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[key].ids, "<u4").tolist() == ids
        assert (got[key].start, got[key].n_tokens) == (before, len(ids))
        before += len(ids)


def test_repeated_keys_and_no_documents(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (2, "other")], "doc_id long, text string")
    store = KeyedStore.write(rows, shared_path(spark, "store-test"))
    assert sorted(r.key for r in store.get(rows.select("doc_id").distinct()).collect()) == [1, 2]
    empty = KeyedStore.write(rows.limit(0), shared_path(spark, "store-test"))
    assert empty.get(rows.select("doc_id")).count() == 0
