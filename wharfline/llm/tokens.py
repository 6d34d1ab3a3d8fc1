"""Token ids of many texts with a public tokenizer file, encoding each distinct word once.

Prose repeats its words, and a byte-pair encoder spends most of its time on splitting and
merging.  Where a tokenizer drops white space, a text's ids are the ids of its words in a row,
so ``WordEncoder`` keeps the ids of words it has met in a bounded table and gathers them with
numpy.  For a tokenizer whose ids depend on the white space between words it encodes whole
texts instead; the ids are the tokenizer's own either way.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Words kept in one worker's table before it starts anew; about 150 bytes each.
TABLE_WORDS = 600_000

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A pre-tokenizer that keeps runs of letters together and drops white space; words of plain
# letters then go straight to the merge step.
LETTER_RUN = r"[\p{L}]+"
LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# Python takes the separators 1C to 1F as white space, tokenizers as marks.
MARK_AFTER_MARK = re.compile(r"[.,](?<=(?:[^\w\s]|[_\x1c-\x1f]).)", re.S)

# Marks that combine with the letter before them, and the one letter whose lower case has such a mark.
COMBINING = regex.compile(r"[\p{M}\u0130]")


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(spec: str) -> int:
    return Tokenizer.from_str(spec).get_vocab_size()


class WordEncoder:
    """Encodes lists of texts; one instance serves all batches of a task."""

    def __init__(self, spec: str, table_words: int = TABLE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(spec)
        self.table_words = table_words
        self.by_word = self._white_space_is_dropped()
        self.letters = self._letter_table(json.loads(spec)) if self.by_word else None
        added = "|".join(re.escape(t["content"]) for t in json.loads(spec).get("added_tokens") or [])
        self.control = re.compile(added, re.I) if added else None
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _white_space_is_dropped(self) -> bool:
        one, two = self._ids("Word,"), self._ids("two")
        return all(self._ids(text) == one + two for text in ("Word, two", "Word,\ntwo", " Word,  \n two\n"))

    def _letter_table(self, spec: dict) -> dict[int, str] | None:
        """Maps small Latin letters to the merge step's alphabet.

        None unless the tokenizer only composes, collapses white space and lower-cases before it
        takes runs of letters; then every word goes through the whole tokenizer.
        """
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if normal != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        if LETTER_RUN not in steps[0]["pattern"].get("Regex", ""):
            return None
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [c for c in map(chr, range(0x61, 0x100)) if LATIN_WORD.fullmatch(c)]
        return {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in latin}

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 12, np.int64)
        self.sizes = np.zeros(1 << 12, np.int64)

    def _word_ids(self, word: str) -> list[int]:
        if self.letters is not None and LATIN_WORD.fullmatch(word):
            return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))]
        return self._ids(word)

    def _spaced(self, text: str) -> str:
        """The text as pieces between single spaces, whose ids in a row are the text's ids.

        Lower case and full stops or commas of their own make fewer distinct pieces.  A mark that
        follows another mark stays with it, since the tokenizer takes both as one run; so does a
        capital sigma, whose lower case depends on what follows.
        """
        if self.letters is not None and "\u03a3" not in text:
            text = text.lower()
            if not MARK_AFTER_MARK.search(text):
                text = text.replace(".", " .").replace(",", " ,")
        return text.replace("\n", " ")

    def _learn(self, words: list[str]) -> None:
        ids = [self._word_ids(w) for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        n, total = len(self.index), int(sizes.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while n + len(ids) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.flat[self.used : self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.starts[n : n + len(ids)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[n : n + len(ids)] = sizes
        self.used += total
        self.index.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        whole = [i for i, t in enumerate(texts) if self.by_word and self._needs_context(t)]
        if not whole:
            return self._encode(texts)
        ids, sizes = self._encode([*map({i: "" for i in whole}.get, range(len(texts)), texts)])
        own = [self._ids(texts[i]) for i in whole]
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        flat = np.fromiter(chain.from_iterable(own), np.uint32, int(lengths.sum()))
        ids = np.insert(ids, np.repeat(np.cumsum(sizes)[whole], lengths), flat)
        sizes[whole] = lengths
        return ids, sizes

    def _needs_context(self, text: str) -> bool:
        """Whether lower-casing or cutting a text up could change its ids.

        Control tokens count only as they are written, and marks combine with letters before these are lower-cased.
        """
        if self.control and self.control.search(text):
            return True
        return not text.isascii() and (bool(COMBINING.search(text)) or not unicodedata.is_normalized("NFC", text))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.index) > self.table_words:
            self._clear()
        split = pc.split_pattern(pa.array([self._spaced(t) for t in texts], pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        words = pieces.dictionary.to_pylist()
        known = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(known < 0)
        if len(missing):
            known[missing] = len(self.index) + np.arange(len(missing))
            self._learn([words[i] for i in missing.tolist()])
        found = known[pieces.indices.to_numpy()]
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        take = np.repeat(self.starts[found] - ends + sizes, sizes) + np.arange(int(ends[-1]))
        return self.flat[take], np.add.reduceat(sizes, split.offsets.to_numpy()[:-1])
