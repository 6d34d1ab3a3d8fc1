"""Benchmark passages in documents, against a plain search over word lists."""

import random
import re
from hashlib import sha256

from wharfline.llm.decontaminate import benchmark_contamination, drop_contaminated, find_passages, remove_passages

SCHEMA = "doc_id long, text string, found string"


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, bench, window=13):
    out = {}
    for doc, text in docs:
        w = words(text)
        hit, items = set(), set()
        for item, other in bench:
            b = words(other)
            n = min(window, len(b))
            grams = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if b else set()
            for i in range(len(w) - n + 1) if b else ():
                if tuple(w[i : i + n]) in grams:
                    hit.update(range(i, i + n))
                    items.add(str(item))
        digest = sha256(",".join(sorted(items)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_texts():
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["Éa", "ß", "X9"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    bench = [(i, text(rnd.choice([3, 12, 13, 14, 40]))) for i in range(12)] + [(90, ""), (91, None), (92, "..."), (9, text(20))]
    docs = [(i, text(200)) for i in range(20)]
    for i in range(20, 60):
        passage = rnd.choice(bench[:12])[1].upper().replace(" ", rnd.choice([" ", ", ", "\n-"]))
        docs.append((i, text(rnd.choice([0, 5, 700])) + " " + passage + "! " + text(rnd.choice([0, 30]))))
    return docs + [(60, None), (61, ""), (62, "... --"), (63, "w1 " * 50_000)], bench


def test_matches_a_plain_search(spark, tmp_path):
    docs, bench = made_texts()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = benchmark_contamination(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == brute(docs, bench)


def test_several_passes_find_the_same(spark):
    docs, bench = made_texts()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(bench, "item_id long, text string")
    one, many = (find_passages(d, b, pass_words=n).orderBy("doc_id").collect() for n in (10**6, 60))
    assert one == many


def test_removal_keeps_other_text_rows_and_columns(spark):
    passage = " ".join(f"Word{i}," for i in range(15))
    rows = [(1, f"before, {passage} after", "x"), (1, "clean", None), (None, None, None), (2, "clean " * 400 + passage, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame([(None, passage.lower())], "item_id long, text string")
    cut = [tuple(r) for r in remove_passages(docs, bench).collect()]
    assert cut == [(1, "before, , after", "x"), rows[1], rows[2], (2, "clean " * 400 + ",", "y")]
    assert [tuple(r) for r in drop_contaminated(docs, bench).collect()] == rows[1:]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", "")], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, none).count() == 1
    assert drop_contaminated(docs.limit(0), none).count() == 0
