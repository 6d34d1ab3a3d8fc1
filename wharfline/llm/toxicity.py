"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words that the labelled examples hold, with document
frequencies of the whole corpus.  Terms that set toxic examples apart carry extra weight.  The examples' vectors form an
inverted index in blocks, each knowing the largest weight of every common term in it.  For a text only blocks are read
that could hold a nearer example than those found, so the nearest examples are exact.  Their votes, weighted by distance
and drawn towards the share of toxic examples, are the score; the neighbours are the evidence.  All examples that tie
with the last neighbour vote, so ids never sway a score.

The number of labelled examples is bounded (``MAX_EXAMPLES``), so the index fits in every task; everything
else reads all documents.  A text that shares no word with an example, an empty or a null one too, gets the share of toxic
examples among those without words.  Rows whose label is null teach nothing; without any examples all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharfline.llm.common import free_name, table, text_chunks
from wharfline.llm.decontaminate import normalised_words

# Labelled examples to learn from, about; with more labels, a sample by hash of the id.
MAX_EXAMPLES = 20_000

# Terms given extra weight, and the least share of the toxic examples that each must occur in.
MAX_TERMS = 256
MIN_SHARE = 0.02

# Least odds ratio and chi-squared share of a term.
MIN_ODDS = 5
MIN_SURPRISE = 20

# Words are also taken by their first bytes, since endings vary.
STEM_BYTES = range(5, 9)

# Squared length that words have in the vector of a text with telling terms.
WORD_SHARE = 0.05

# Words kept as a matrix, since most examples have them.
COMMON_WORDS = 768

NEIGHBOURS = 9
BLOCK = 64
TEXTS_AT_ONCE = 128

# Cosines are compared to this precision.
ROUNDING = 1e-5

# Added to a neighbour's distance; the smaller, the more a copy outweighs the rest.
NEARBY = 0.02
TOXIC = 0.7

SCORED = T.StructType(
    [
        T.StructField("score", T.DoubleType(), False),
        T.StructField("neighbours", T.ArrayType(T.LongType(), False), False),
        T.StructField("similarities", T.ArrayType(T.DoubleType(), False), False),
    ]
)
SCORED_ARROW = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.int64())), ("similarities", pa.list_(pa.float64()))])


def words_of(text: bytes | None) -> list[bytes]:
    return normalised_words((text or b"").decode().lower().encode())


def terms_of(text: bytes | None) -> list[bytes]:
    """All words of a text and their stems, once each."""
    words = set(words_of(text))
    return list(words.union(*({w[:n] for w in words} for n in STEM_BYTES)))


@dataclass
class Terms:
    """Numbers the terms of texts: first the telling terms, then one that stands for all words, then each word."""

    telling: list[bytes]
    words: pa.Array

    def __len__(self) -> int:
        return len(self.telling) + 1 + len(self.words)

    def counts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) in order; only texts with telling terms have the one for all words."""
        lists = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        found = pa.array(chain.from_iterable(lists), pa.binary(), size=int(sizes.sum())).dictionary_encode()
        distinct, at = found.dictionary, found.indices.to_numpy()
        owner, width, all_words = np.repeat(np.arange(len(lists)), sizes), len(self), len(self.telling)
        keys = []
        known = pc.index_in(distinct, self.words).fill_null(-1).to_numpy()[at]
        keys.append((owner * width + all_words + 1 + known)[known >= 0])
        lengths = pc.binary_length(distinct).to_numpy()
        for length in {len(t) for t in self.telling}:
            # Stems are the first bytes of longer words too; other terms are whole words.
            fits = lengths >= length if length in STEM_BYTES else lengths == length
            terms = pa.array([t if len(t) == length else None for t in self.telling], pa.binary())
            numbers = pc.index_in(pc.binary_slice(distinct, 0, length), terms).fill_null(-1).to_numpy()
            told = np.where(fits, numbers, -1)[at]
            keys.append((owner * width + told)[told >= 0])
        telling = np.unique(np.concatenate(keys[1:]) // width) if self.telling else np.zeros(0, np.int64)
        keys, times = np.unique(np.concatenate(keys), return_counts=True)
        keys, times = np.concatenate([keys, telling * width + all_words]), np.concatenate([times, sizes[telling]])
        order = np.argsort(keys, kind="stable")
        return keys[order] // width, keys[order] % width, times[order]


def weighted(idf: np.ndarray, telling: int, owner: np.ndarray, terms: np.ndarray, times: np.ndarray, rows: int) -> np.ndarray:
    """TF-IDF weights of texts, each a vector of length 1.

    Telling terms, where a text has any, outweigh its words; the term for all words keeps texts that are full of
    them apart from those that use one in passing.
    """
    extra = terms <= telling
    weights = np.where(terms < telling, times, np.sqrt(times)) * idf[terms]
    squares = weights * weights
    told = np.bincount(owner[extra], squares[extra], rows)
    plain = np.bincount(owner[~extra], squares[~extra], rows)
    share = np.where(told > 0, np.where(plain > 0, WORD_SHARE, 0), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(extra, np.sqrt((1 - share) / told)[owner], np.sqrt(share / plain)[owner])
    return weights * scale


@dataclass
class Examples:
    """Vectors of labelled examples as a block-max inverted index.

    The commonest terms form a matrix, with the largest weight of each in every block; rarer ones have lists
    of the examples that hold them.  The matrix is mostly empty, so only its filled cells are sent to tasks.
    """

    terms: Terms
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    base: float
    base_without_terms: float
    # Term to column of the matrix, or -1.
    column: np.ndarray
    cells: np.ndarray
    cell_weights: np.ndarray
    highest: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: Terms, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, vectors: tuple) -> Examples:
        """From (example, term, occurrences), in order, of the examples with the given ids and labels."""
        owner, term, times = vectors
        told = len(terms.telling)
        weights = weighted(idf, told, owner, term, times, len(ids)).astype(np.float32)
        found = np.unique(owner)
        held = np.bincount(term, minlength=len(terms))
        held[: told + 1] = len(ids) + 1
        columns = np.sort(np.argsort(-held, kind="stable")[: told + 1 + COMMON_WORDS])
        column = np.full(len(terms), -1, np.int32)
        column[columns] = np.arange(len(columns))
        # Examples with the same telling terms, then the same strongest words, stand together, so that blocks differ.
        alike: dict[int, list[int]] = {o: [] for o in found.tolist()}
        strongest = np.lexsort((-weights, owner))
        strongest = strongest[column[term[strongest]] > told]
        for o, t in chain(zip(owner[term < told].tolist(), term[term < told].tolist()), zip(owner[strongest].tolist(), term[strongest].tolist())):
            alike[o].append(t)
        order = np.array(sorted(alike, key=lambda o: (alike[o], ids[o])), np.int64)
        place = np.zeros(len(ids), np.int64)
        place[order] = np.arange(len(order))
        blocks = -(-len(order) // BLOCK)
        small = lambda values, most: values.astype(np.min_scalar_type(most))
        dense = column[term] >= 0
        rows, across = place[owner[dense]], column[term[dense]]
        highest = np.zeros((blocks, len(columns)), np.float32)
        np.maximum.at(highest, (rows // BLOCK, across), weights[dense])
        cells = small(rows * len(columns) + across, blocks * BLOCK * len(columns))
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(term[rare], kind="stable")]
        starts = small(np.concatenate([[0], np.cumsum(np.bincount(term[rare], minlength=len(terms)))]), len(rare))
        places = small(place[owner[rare]], len(ids))
        without = np.setdiff1d(np.arange(len(ids)), found)
        share = lambda votes: float(votes.mean()) if len(votes) else 0.0
        votes, bases = toxic[order].astype(float), (share(toxic), share(toxic[without]))
        return cls(terms, idf, ids[order], votes, *bases, column, cells, weights[dense], highest, starts, places, weights[rare])

    @cached_property
    def common(self) -> np.ndarray:
        """Weights of the commonest terms, one row for each example."""
        weights = np.zeros((len(self.highest) * BLOCK, self.highest.shape[1]), np.float32)
        weights.reshape(-1)[self.cells] = self.cell_weights
        return weights

    def nearest(self, vectors: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, places and cosines of the k most similar examples, and of all that tie with the last.

        The texts come as (text, term, weight).  Each text's most promising blocks show how similar its neighbours
        are at least; then only blocks that could hold nearer ones are read.
        """
        owner, terms, weights = vectors
        columns, blocks = self.column[terms], len(self.highest)
        dense = columns >= 0
        common = np.zeros((rows, self.highest.shape[1]), np.float32)
        common[owner[dense], columns[dense]] = weights[dense]
        owner, terms, weights = owner[~dense], terms[~dense], weights[~dense].astype(np.float32)
        starts = self.starts[terms].astype(np.int64)
        sizes = self.starts[terms + 1] - starts
        take = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = np.repeat(owner * blocks * BLOCK, sizes) + self.places[take]
        products = self.weights[take] * np.repeat(weights, sizes)
        sums = np.bincount(at, products, rows * blocks * BLOCK).astype(float, copy=False).reshape(rows, blocks, BLOCK)
        bounds = sums.max(2) + common @ self.highest.T + ROUNDING
        first = np.argsort(-bounds, axis=1)[:, : -(-2 * k // BLOCK) + 1]
        wanted, done = np.zeros((rows, blocks), bool), np.zeros((rows, blocks), bool)
        np.put_along_axis(wanted, first, True, 1)
        least = np.zeros((rows, 1))
        for last in (False, True):
            for b in np.flatnonzero(wanted.any(0)).tolist():
                texts = np.flatnonzero(wanted[:, b])
                sums[texts, b] += common[texts] @ self.common[b * BLOCK : (b + 1) * BLOCK].T
            done |= wanted
            if not last:
                found = np.take_along_axis(sums, first[:, :, None], 1).reshape(rows, -1)
                least = np.partition(found, -min(k, found.shape[1]), 1)[:, [-min(k, found.shape[1])]]
                wanted = (bounds >= least) & ~done
        results = []
        for i in range(rows):
            read = np.flatnonzero(done[i])
            cosines = sums[i, read].ravel()
            near = np.flatnonzero(cosines >= max(least[i, 0] - ROUNDING, ROUNDING))
            cosines, at = cosines[near].round(5), read[near // BLOCK] * BLOCK + near % BLOCK
            if len(at) > k:
                near = cosines >= np.partition(cosines, -k)[-k]
                cosines, at = cosines[near], at[near]
            best = np.lexsort((self.ids[at], -cosines))
            results.append((at[best], cosines[best]))
        return results

    def score(self, texts: list[bytes | None], k: int = NEIGHBOURS) -> list[dict]:
        """Score, nearest examples and their cosines for each text."""
        if not len(self.ids):
            return [{"score": self.base_without_terms, "neighbours": [], "similarities": []} for _ in texts]
        owner, terms, times = self.terms.counts(texts)
        weights = weighted(self.idf, len(self.terms.telling), owner, terms, times, len(texts))
        results = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            rows = min(TEXTS_AT_ONCE, len(texts) - start)
            part = slice(*np.searchsorted(owner, (start, start + rows)))
            for at, cosines in self.nearest((owner[part] - start, terms[part], weights[part]), rows, k):
                votes = 1 / (1 + NEARBY - np.minimum(cosines, 1))
                score = float((votes @ self.toxic[at] + self.base) / (votes.sum() + 1)) if len(at) else self.base_without_terms
                results.append({"score": score, "neighbours": self.ids[at[:k]].tolist(), "similarities": cosines[:k].tolist()})
        return results


def telling_terms(examples: DataFrame, max_terms: int, min_share: float) -> list[bytes]:
    """Words and stems that toxic examples have far more often than others; (text, toxic) rows go in."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            held = pa.array([terms_of(t) for t in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([held, rows.column("toxic")], ["terms", "toxic"])

    # Copies of a text would lend their rarest words weight.
    texts = examples.select("text", "toxic").dropDuplicates(["text"])
    total, toxic = texts.agg(F.count("*"), F.count_if("toxic")).first()
    each = texts.mapInArrow(terms, "terms array<binary>, toxic boolean").select(F.explode("terms").alias("term"), "toxic")
    counts = each.groupBy("term").agg(F.count_if("toxic").alias("hits"), F.count_if(~F.col("toxic")).alias("others"))
    odds = F.expr(f"(hits + 0.5) * ({total - toxic} - others + 0.5) / ((others + 0.5) * ({toxic} - hits + 0.5))")
    expected = F.expr(f"(hits + others) * {toxic} / {max(total, 1)}")
    surprise = (F.col("hits") - expected) * (F.col("hits") - expected) / expected
    telling = counts.where((F.col("hits") >= max(2, min_share * toxic)) & (odds >= MIN_ODDS)).withColumn("surprise", surprise)
    ranked = telling.where(f"surprise >= {MIN_SURPRISE}").orderBy(F.desc("surprise"), "term").limit(max_terms)
    return [bytes(r["term"]) for r in ranked.collect()]


def vocabulary(examples: DataFrame) -> pa.Array:
    """Every word of the examples once, in order."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(set(chain.from_iterable(map(words_of, texts))), pa.binary())], ["word"])

    found = examples.select("text").mapInArrow(words, "word binary").distinct().toArrow().column("word")
    return pa.array(sorted(found.to_pylist()), pa.binary())


def inverse_frequencies(docs: DataFrame, text_col: str, shared: Broadcast[Terms]) -> np.ndarray:
    """IDF of all terms over all documents; 1 for the term that stands for all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rows = shared.value, 0
        held = np.zeros(len(terms), np.int64)
        for _, texts in text_chunks(batches, text_col):
            rows += len(texts)
            held += np.bincount(terms.counts(texts)[1], minlength=len(terms))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(held[found], rows))], ["term", "n"])

    counts = docs.select(text_col).mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(shared.value) + 1)
    # The number of texts, as term -1, comes last.
    held[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    idf = np.log((1 + held[-1]) / (1 + held[:-1])) + 1
    idf[len(shared.value.telling)] = 1
    return idf


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    min_share: float = MIN_SHARE,
) -> Examples:
    """The index of examples from ``labels`` (id, toxic 0 or 1) and the texts of ``docs``."""
    known = labels.select(labels[id_col].alias("id"), (labels["toxic"] == 1).alias("toxic")).dropna()
    count = known.count()
    if count > max_examples:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(max_examples / count * (1 << 30)))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    # At most about max_examples narrow rows.
    examples = texts.join(F.broadcast(known), "id")
    terms = Terms(telling_terms(examples, max_terms, min_share), vocabulary(examples))
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    idf = inverse_frequencies(docs, text_col, shared)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, held in text_chunks(batches, "text"):
            owner, term, times = shared.value.counts(held)
            borders = np.searchsorted(owner, np.arange(len(held) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(borders, pa.array(v.astype(np.int32))) for v in (term, times)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("toxic"), *lists], ["id", "toxic", "terms", "times"])

    schema = "id bigint, toxic boolean, terms array<int>, times array<int>"
    rows = examples.select(F.col("id").cast("long"), "text", "toxic").mapInArrow(counted, schema).toArrow().combine_chunks()
    flat = lambda name: pc.list_flatten(rows.column(name)).to_numpy()
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows.column("terms")).to_numpy())
    toxic = rows.column("toxic").to_numpy()
    return Examples.of(terms, idf, rows.column("id").to_numpy(), toxic, (owner, flat("terms"), flat("times")))


def score_toxicity(docs: DataFrame, examples: Examples, text_col: str = "text", scored: str = "scored") -> DataFrame:
    """Add the struct ``scored``: score from 0 to 1, and the nearest examples with their cosines."""
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text_col):
            results = pa.array(shared.value.score(texts), SCORED_ARROW)
            yield pa.RecordBatch.from_arrays([*rows.columns, results], [*rows.schema.names, scored])

    return docs.mapInArrow(voted, T.StructType([*docs.schema.fields, T.StructField(scored, SCORED, False)]))


def is_held_out(id_col: Column) -> Column:
    """The third of the documents whose labels are kept for testing."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, examples: Examples, text_col: str = "text", limit: float = TOXIC) -> DataFrame:
    """The documents that score under ``limit``, with their columns as they were."""
    scored = free_name(docs.columns, "scored")
    return score_toxicity(docs, examples, text_col, scored).where(F.col(f"{scored}.score") < limit).drop(scored)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by the labels outside the held-out third."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels")
    examples = learn(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, examples)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "scored.score",
        (F.col("scored.score") >= TOXIC).cast("int").alias("predicted"),
        F.slice("scored.neighbours", 1, 3).alias("nearest_examples"),
        F.slice("scored.similarities", 1, 3).alias("similarities"),
    )
