"""A ledger of quality rules: every rule is evaluated once, policies are applied afterwards.

``quality_ledger`` measures each text and stores, beside the measurements, one integer whose bits say
which rules the text fails.  A policy is a set of rules and so a bit mask: applying it, or asking what
it would keep without one of its rules, needs the bits alone and never the texts again.

Words are runs of characters other than white space.  A null text is one without words.  Repeated
rows and further columns, also ones with the names of measurements, are carried along unharmed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import free_name, table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words of the windows in which repetition is looked for.
REPEAT_WINDOW = 5

# Each rule's condition over the measurements, true where a text fails it.  A rule's bit is its place
# here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "stuttered_words": "10 * n_stutters > 3 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# Versions stay as they are once used; a changed policy gets a new name.
POLICIES = {
    "basic-1": ["few_words", "repeated_words"],
    "prose-1": ["few_words", "repeated_words", "many_symbols", "repeated_lines", "mostly_capitals", "stuttered_words"],
}
CURRENT_POLICY = "prose-1"


def count_characters(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def with_measurements(docs: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add the struct ``into`` with all measurements of a text."""
    names = ["text", "words", "grams", "ordered", "repeated", "lines"]
    text, words, grams, ordered, repeated, lines = (free_name(docs.columns, f"__{n}") for n in names)
    n = REPEAT_WINDOW
    out = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    out = out.withColumn(words, F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    out = out.withColumn(lines, F.filter(F.split(text, "\n"), lambda s: F.length(F.translate(s, WHITE_SPACE, "")) > 0))
    # A window's hash is enough to compare windows of one text.
    window = F.expr(f"transform(sequence(1, size({words}) - {n - 1}), i -> xxhash64(slice({words}, i, {n})))")
    out = out.withColumn(grams, F.when(F.size(words) >= n, window).otherwise(F.array().cast("array<bigint>")))
    # Sorting brings equal windows together; texts without any are spared it.
    by_hash = F.expr(f"sort_array(transform({grams}, (g, i) -> struct(g, i)))")
    out = out.withColumn(ordered, F.when(F.size(F.array_distinct(grams)) < F.size(grams), by_hash))
    beside = f"(x, k) -> x.g = get({ordered}, k - 1).g or x.g = get({ordered}, k + 1).g"
    out = out.withColumn(repeated, F.expr(f"sort_array(transform(filter({ordered}, {beside}), x -> x.i))"))
    covered = F.expr(
        f"aggregate({repeated}, struct(0L as words, {-n} as last), "
        f"(a, i) -> struct(a.words + least({n}, i - a.last) as words, i as last), a -> a.words)"
    )
    stutters = F.expr(f"size(filter({words}, (w, i) -> w = get({words}, i - 1)))")
    measured = F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - count_characters(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        count_characters(text, CAPITALS).alias("n_capitals"),
        stutters.cast("long").alias("n_stutters"),
    )
    return out.withColumn(into, measured).drop(text, words, grams, ordered, repeated, lines)


def mask(rules: list[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def quality_ledger(docs: DataFrame, text_col: str = "text", measured: str = "measured", failed: str = "failed") -> DataFrame:
    """The documents with the struct ``measured`` and the integer ``failed``, a bit per failed rule."""
    inner = free_name(docs.columns, "m")
    out = with_measurements(docs, text_col, inner)
    fields = out.schema[inner].dataType.names
    bits = []
    for i, condition in enumerate(RULES.values()):
        words = [f"`{inner}`.{w}" if w in fields else w for w in condition.split()]
        bits.append(F.when(F.expr(" ".join(words)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    out = out.withColumn(free_name(docs.columns, "f"), reduce(Column.bitwiseOR, bits))
    return out.withColumnsRenamed({inner: measured, out.columns[-1]: failed})


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY, failed: str = "failed") -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule keeps out.

    Texts are first counted per pattern of failed rules, of which there are few.
    """
    rules = POLICIES[policy]
    enforced = F.col(failed).bitwiseAND(F.lit(mask(rules)).cast("long"))
    patterns = ledger.groupBy(enforced.alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in rules]))
    pairs = patterns.select("bits", "count", each.alias("r"))
    return pairs.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its main measurements, whether it fails the basic rules, and the current verdict."""
    ledger = quality_ledger(table(spark, source_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[f"measured.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(F.col("failed"), "basic-1")).alias("base_failed"),
        (passes(F.col("failed"), "basic-1") & passes(F.col("failed"))).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )
