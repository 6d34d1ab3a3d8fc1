"""Nearest examples against a search over all of them, and accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wharfline.llm import toxicity
from wharfline.llm.toxicity import Examples, Terms, drop_toxic, learn, score_toxicity, toxicity_scores, weighted, words_of


def example_index(texts, telling, idf=None, ids=None, toxic=None):
    words = sorted({w for t in texts for w in words_of(t)})
    terms = Terms(telling, pa.array(words, pa.binary()))
    idf = np.array([1 + t % 7 / 5 for t in range(len(terms))]) if idf is None else idf
    ids = np.arange(len(texts)) if ids is None else ids
    return Examples.of(terms, idf, ids, np.zeros(len(texts), bool) if toxic is None else toxic, terms.counts(texts))


@pytest.mark.parametrize("telling", [[], [b"w1", b"w25"]])
def test_nearest_examples_are_exact(telling, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON_WORDS", 10)
    rnd = random.Random(2)
    text = lambda: " ".join(f"w{int(rnd.paretovariate(0.6)) % 300}" for _ in range(rnd.randrange(0, 12))).encode()
    texts = [text() for _ in range(700)]
    index = example_index(texts, telling)

    def dense(texts):
        owner, terms, times = index.terms.counts(texts)
        vectors = np.zeros((len(texts), len(index.terms)))
        vectors[owner, terms] = weighted(index.idf, len(telling), owner, terms, times, len(texts))
        return vectors

    queries = [text() for _ in range(60)] + texts[:20]
    owner, terms, times = index.terms.counts(queries)
    found = index.nearest((owner, terms, weighted(index.idf, len(telling), owner, terms, times, len(queries))), len(queries), 15)
    for cosines, (at, got) in zip(dense(queries) @ dense(texts).T, found):
        want = np.sort(cosines[cosines > 1e-4])[::-1]
        assert len(at) >= min(15, len(want)) and np.allclose(got[:15], want[:15], atol=3e-5)
        assert np.allclose(cosines[index.ids[at]], got, atol=3e-5)
        # All that tie with the last are there.
        assert len(at) >= (want > got[-1] + 3e-5).sum() if len(at) else not len(want)


def test_copies_of_examples_with_rare_words_only():
    # Every word stands in one text; the texts are made up for the test.
    texts = [" ".join(f"x{i}y{j}" for j in range(20)).encode() for i in range(300)]
    toxic = np.arange(300) % 10 == 0
    scores = np.array([r["score"] for r in example_index(texts, [b"insult"], toxic=toxic).score(texts)])
    assert (scores[toxic] >= 0.7).all() and (scores[~toxic] < 0.3).all()


def test_ids_never_sway_a_score():
    texts, toxic = [b"the same words"] * 20 + [b"other words"] * 5, np.arange(25) % 2 == 0
    one, two = (example_index(texts, [], ids=ids, toxic=toxic).score([b"the same words"]) for ids in (np.arange(25), np.arange(25)[::-1].copy()))
    assert one[0]["score"] == pytest.approx(two[0]["score"])


def test_held_out_labels(spark, data_dir):
    scores = toxicity_scores(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = scores.join(labels, "doc_id").where("held_out").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    hits, missed, wrong = n.get((1, 1), 0), n.get((1, 0), 0), n.get((0, 1), 0)
    assert hits >= 0.9 * (hits + missed) and wrong <= 0.01 * n[0, 0]
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    # The insults are made up for the test.
    rows = [(i, f"you {'grumbleface' if i % 2 else 'dear'} number {i}", "x") for i in range(1, 200)] + [(None, None, None), (500, "", "x"), (500, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, scored string")
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("toxic")).union(spark.createDataFrame([(500, None)], "a long, b long"))
    kept = drop_toxic(docs, learn(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *range(2, 200, 2), 500, 500]
    untaught = score_toxicity(docs, learn(docs, labels.limit(0)), scored="s")
    assert untaught.where("s.score = 0").count() == len(rows)
    assert drop_toxic(docs.limit(0), learn(docs.limit(0), labels)).count() == 0
