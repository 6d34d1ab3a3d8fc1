"""Quality measurements against direct counts, policies and ablations."""

import re
from collections import Counter

from pyspark.sql import functions as F

from wharfline.llm.quality import ablations, document_quality, mask, passes, quality_ledger

TEXTS = [None, "", "  \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 30_000, " x\x0by\x0cz\rw \nline one\nline one\n\nline one ",
         "a b c d e f a b c d e f g h i j k l", "## ** $$ %% && || < >", "É\xa0É É É", "A\x1cB C", "THIS IS ALL CAPITALS AND NOTHING ELSE BUT MORE OF IT"]


def direct(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    n = len(words)
    counts = (n, sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return counts + (n < 10 or 100 * len(repeated) > 20 * n,)


def test_measurements(spark, data_dir, tmp_path):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows += [(10_000 + i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: direct(t) for i, t in rows}
    assert not any(r.kept and r.base_failed for r in got.values())


def test_ledger_keeps_rows_and_columns(spark):
    rows = [(1, "a", 5, 6), (1, "a", 5, 6), (None, None, None, None)]
    ledger = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string, m int, f int"))
    assert [tuple(r)[:4] for r in ledger.collect()] == rows
    assert quality_ledger(ledger.select("doc_id", "text").limit(0)).count() == 0


def test_ablations_count_texts_that_one_rule_keeps_out(spark):
    both, one = mask(["few_words", "many_symbols"]), mask(["many_symbols"])
    ledger = spark.createDataFrame([(both,), (one,), (one,), (0,), (mask(["long_words"]),)], "failed long")
    got = {r.rule: (r.failing, r.failing_only_this) for r in ablations(ledger).collect()}
    assert got["few_words"] == (1, 0) and got["many_symbols"] == (3, 2) and got["repeated_lines"] == (0, 0)
    assert ledger.where(passes(F.col("failed"))).count() == 2
