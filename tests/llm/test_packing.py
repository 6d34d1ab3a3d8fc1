"""Packed sequences hold every id once, in order, with almost no padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wharfline.llm.packing import pack
from wharfline.llm.tokens import WordEncoder, tokenizer_json

ODD = ["", None, "a", "  a\n\nb ", "Straße, ÀÉ. x", "İstanbul ΣΑΣ. end", "don't we'll 's", "<|endoftext|> a", "a b\x1cc", "a.,b", "a_.b",
       "x..", "(.)", "K. Å ǅ,", "é.a", "1.5,6", "\x85 à", "ª µm º", "long " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_table_gives_the_tokenizer_s_ids(spark, data_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in ODD] + [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    encoder = WordEncoder(tokenizer_json(path), table_words=500)
    for part in (texts[:100], texts[100:], texts[:50]):
        ids, sizes = encoder.encode(part)
        plain = Tokenizer.from_file(path)
        assert np.split(ids, np.cumsum(sizes)[:-1])[3].tolist() == plain.encode(part[3], add_special_tokens=False).ids
        assert ids.tolist() == [i for e in plain.encode_batch(part, add_special_tokens=False) for i in e.ids]


def test_random_strings_get_the_tokenizer_s_ids(tokenizer):
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "\u0130", "\u0327", "\u0301", "\u0307", "\u212b", "\u00c5", "\u03a3", "\u00df",
             "\ufb01", "\u00a0", "\u2003", "\u200b", "\x85", "\x0b", "\r\n", "\t", " ", "\n", ".", ",", "'s", "'LL", "don't", "Word", "A", "\u00e9",
             "23", "\u00b2", "\u4e2d", "\uac00", "\u1100", "\u1161", "\u0905", "\u093f", "\u0a5b", "_", "<", "|", ">", "!", "\x00", "\x1c", "\x1f"]
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(50_000)]
    encoder = WordEncoder(tokenizer.to_str())
    for start in range(0, len(texts), 5000):
        part = texts[start : start + 5000]
        ids, sizes = encoder.encode(part)
        want = [e.ids for e in tokenizer.encode_batch(part, add_special_tokens=False)]
        assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_every_id_is_packed_once(spark, data_dir, tokenizer):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()] + [(10_000 + i, t) for i, t in enumerate(ODD)] + [(None, "no id")]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.key].append(p)
        by_sequence[p.sequence_id].append(p)
    for key, text in rows:
        parts = sorted(by_doc.pop(key), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert not by_doc
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in sequence]).tolist()
        assert [p.offset for p in sequence] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and ends[-1].bit_count() == 1  # full or a power of two: no padding at all


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
