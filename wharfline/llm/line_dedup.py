"""Remove passages of several lines that stand elsewhere in the corpus too.

A text is taken as lines, a long line as its sentences.  Each line is hashed, and a rolling hash runs
over every two neighbouring line hashes, or over as many as it takes to reach five words; a single line long
enough to be a passage has one of its own.  Blank lines don't count.
A chunk is a stretch in which all rolling hashes occur more than once in the corpus, so its borders depend
on what it says and not on where it stands: text put in before it shifts nothing, and no fixed line count
cuts off its ends.  Before anything is removed, the bytes behind equal hashes are compared.  Chunks of
fewer than 30 words stay, however common.

Of each passage the copy in the document with the smallest id stays, the earliest one if it
holds several.  Removing a whole text leaves an empty one, so no row is lost.  Null texts stay null.  Rows
with equal ids and texts are treated alike and don't count as copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import free_name, shared_path, table
from wharfline.sources.warehouse import saved

# Ends of lines and of sentences; the mark stays with the line before it.
LINE_ENDS = ["\n", ". ", "! ", "? ", "。", "！", "？"]

# Put behind each line end to cut there, which is faster than a pattern; texts that hold it are cut by pattern.
CUT = "\x01"

# Writing without spaces between words: a word is one character in the first group, about five in the second.
SINGLE = r"\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
JOINED = r"\u0E00-\u109F\u1780-\u17FF"
WORD = rf"[^\s{SINGLE}{JOINED}]++|[{SINGLE}][\u3001-\u3003\u3008-\u301F\uFF01-\uFF0F\uFF1A-\uFF1F]*+|[{JOINED}]{{1,5}}+"

MIN_WORDS = 30

# White space at the end of a line depends on what follows the passage, so it doesn't count.
WHITE_SPACE = " \t\n\v\f\r"

# Neighbouring lines with fewer words say too little to tell passages apart, so further lines are added.
MIN_STRETCH_WORDS = 5


def lines_of(text: str) -> str:
    # Looking for a mark is many times faster than replacing it, and most texts hold few of them.
    ends = ", ".join(f"'{end}'" for end in LINE_ENDS)
    marked = f"aggregate(array({ends}), `{text}`, (t, end) -> if(contains(t, end), replace(t, end, end || '{CUT}'), t))"
    pattern = "|".join(rf"(?<=\\Q{end}\\E)" for end in LINE_ENDS)
    return f"if(contains(`{text}`, '{CUT}'), split(`{text}`, '{pattern}'), split({marked}, '{CUT}'))"


def words_in(text: str) -> str:
    return f"regexp_count({text}, '{WORD}')".replace("\\", "\\\\")


def trimmed_lines_of(text: str) -> str:
    """The lines of ``lines_of`` without the white space at their ends.

    Further line breaks mark the other ends, in place of the space there.
    """
    ends = ", ".join(f"'{end}'" for end in LINE_ENDS if end != "\n")
    marked = f"aggregate(array({ends}), `{text}`, (t, end) -> if(contains(t, end), replace(t, end, rtrim(end) || '\n'), t))"
    # Trimming spaces alone is faster, and does where the text has no other white space.
    others = " or ".join(f"contains(`{text}`, '{c}')" for c in WHITE_SPACE if c not in " \n")
    lines = f"split({marked}, '\n')"
    return f"if({others}, transform({lines}, s -> trim(trailing '{WHITE_SPACE}' from s)), transform({lines}, s -> rtrim(s)))"


def passage_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """Per distinct (id, text): the rolling hashes with the first and last line that each covers."""
    lines = docs.select("id", F.xxhash64("text").alias("text_hash"), F.expr(trimmed_lines_of("text")).alias("lines"))
    # Counting spaces is several times faster than looking for words.  It misses words only in writing of three bytes or more
    # a character; where these could make a difference, the words are looked for.
    spaces = "octet_length(s) - octet_length(replace(if(contains(s, '\t'), replace(s, '\t', ''), s), ' ', ''))"
    each = f"transform(lines, (s, i) -> struct(i as at, s as said, {spaces} + 1 as n, (octet_length(s) - length(s)) div 2 as more))"
    unsure = " or ".join(f"s.n < {least} and s.n + s.more >= {least}" for least in (MIN_STRETCH_WORDS, min_words))
    counted = f"s -> struct(s.at, xxhash64(s.said) as h, if({unsure}, {words_in('s.said')}, s.n) as n)"
    hashed = lines.select("id", "text_hash", F.expr(f"transform(filter({each}, s -> s.said != ''), {counted})").alias("lines"))
    alone = f"transform(filter(lines, s -> s.n >= {min_words}), s -> struct(s.at as first, s.at as last, s.h as hash))"
    # Every line has a word, so no stretch needs more lines than words.
    stretches = [stretches_of(size) for size in range(2, MIN_STRETCH_WORDS + 1)]
    return hashed.select("id", "text_hash", F.expr(f"concat({', '.join(stretches)}, {alone})").alias("parts"))


def stretches_of(size: int) -> str:
    """Hashes of all stretches of ``size`` lines that have enough words, and would not without their first or last line.

    Looking from both ends, a repeated passage is covered up to its last line.  Two lines are always taken.
    """
    if size == 2:
        pairs = "slice(lines, 1, greatest(size(lines) - 1, 0)), slice(lines, 2, size(lines))"
        each = f"if(a.n + b.n >= {MIN_STRETCH_WORDS}, struct(a.at as first, b.at as last, xxhash64(a.h, b.h) as hash), null)"
        return f"filter(zip_with({pairs}, (a, b) -> {each}), p -> p is not null)"
    held = [f"lines[i + {k}]" for k in range(size)]
    words = [f"{line}.n" for line in held]
    # The second line is never left out.  As each line has a word, most are too long for that, which is seen before others are read.
    enough = f"s.n <= {MIN_STRETCH_WORDS + 1 - size} and {' + '.join(words)} >= {MIN_STRETCH_WORDS}"
    enough += f" and least({' + '.join(words[1:])}, {' + '.join(words[:-1])}) < {MIN_STRETCH_WORDS}"
    hashes = f"xxhash64({', '.join(f'{line}.h' for line in held)})"
    each = f"if({enough}, struct({held[0]}.at as first, {held[-1]}.at as last, {hashes} as hash), null)"
    return f"filter(transform(slice(lines, 2, greatest(size(lines) - {size - 1}, 0)), (s, i) -> {each}), p -> p is not null)"


def repeated_parts(hashes: DataFrame) -> DataFrame:
    """Per text: its parts that occur more than once, and of each whether this is a copy to remove."""
    numbered = saved(hashes.select(F.monotonically_increasing_id().alias("row"), "id", "text_hash", "parts"), "line-hashes")
    parts = numbered.select("row", F.explode("parts").alias("part")).select("row", "part.*")
    # The common hashes are written before they are joined: Spark can then split the rows of a very common line.
    common = saved(parts.groupBy("hash").count().where("count > 1").select("hash"), "common-hashes")
    places = parts.join(common, "hash").join(numbered.select("row", "id", "text_hash"), "row")
    places = saved(places.drop("row"), "repeated-lines")
    kept = places.groupBy("hash").agg(F.min(F.struct("id", "text_hash", "first", "last")).alias("kept")).select("kept.*", "hash")
    marked = places.withColumn("copy", F.lit(True)).unionByName(kept.withColumn("copy", F.lit(False)))
    found = marked.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last", "hash", "copy"))).alias("parts"))
    # A part that is kept stands in its text's list twice, marked as kept and then as a copy.
    kept_too = "p.copy and get(parts, i - 1) <=> named_struct('first', p.first, 'last', p.last, 'hash', p.hash, 'copy', false)"
    return found.withColumn("parts", F.expr(f"filter(parts, (p, i) -> not ({kept_too}))"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, removed: str | None = None
) -> DataFrame:
    """The documents without copied passages; ``removed`` names a further column for the passages removed."""
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    repeated = repeated_parts(passage_hashes(texts, min_words))
    own_id, own_hash, parts, lines, chunks = (free_name(docs.columns, f"__{n}") for n in ("id", "hash", "parts", "lines", "chunks"))
    found = repeated.toDF(own_id, own_hash, parts)
    same = docs[id_col].eqNullSafe(F.col(own_id)) & (F.xxhash64(docs[text_col]) == F.col(own_hash))
    # The texts are shuffled once; the comparison and the result both read what is written here.
    joined_texts, path = docs.join(found, same, "left").drop(own_id, own_hash), shared_path(docs.sparkSession, "texts-with-copies")
    joined_texts.write.option("compression", "zstd").parquet(path)
    matched = docs.sparkSession.read.schema(joined_texts.schema).parquet(path)

    # Equal hashes of different bytes: none are to be expected, and what they mark stays.
    said = matched.where(f"`{parts}` is not null").select(F.expr(trimmed_lines_of(text_col)).alias("lines"), F.col(parts).alias("parts"))
    # The lines are cut and trimmed once per text, before its parts become rows.
    part = "struct(p.hash, if(size(lines) > p.last, array_join(slice(lines, p.first + 1, p.last - p.first + 1), ''), null) as said)"
    said = said.select(F.explode(F.expr(f"transform(parts, p -> {part})")).alias("part")).select("part.*")
    clashes = [r["hash"] for r in said.distinct().groupBy("hash").count().where("count > 1").collect()]
    is_copy = "p.copy" + (f" and p.hash not in ({', '.join(map(str, clashes))})" if clashes else "")

    # Neighbouring or overlapping copies make up one chunk.
    # The parts are in order; a chunk joins the list when the next one begins.
    copies = f"filter(`{parts}`, p -> {is_copy})"
    chunk = "struct<first:int,last:int>"
    joined = (
        f"aggregate({copies}, struct(cast(array() as array<{chunk}>) as done, cast(null as {chunk}) as open), (a, p) -> if(p.first <= a.open.last + 1, "
        "struct(a.done as done, struct(a.open.first as first, greatest(a.open.last, p.last) as last) as open), "
        "struct(if(a.open is null, a.done, concat(a.done, array(a.open))) as done, struct(p.first as first, p.last as last) as open)), "
        "a -> if(a.open is null, a.done, concat(a.done, array(a.open))))"
    )
    said_in = f"array_join(slice(`{lines}`, c.first + 1, c.last - c.first + 1), '')"
    # The beginning of most chunks has enough words, so the rest need not be looked through.
    beginning = f"left({said_in}, {12 * min_words})"
    long_enough = f"filter(`{chunks}`, c -> {words_in(beginning)} >= {min_words} or {words_in(said_in)} >= {min_words})"
    out = matched.withColumn(lines, F.when(F.col(parts).isNotNull(), F.expr(lines_of(text_col))))
    out = out.withColumn(chunks, F.expr(joined))
    out = out.withColumn(chunks, F.expr(long_enough))
    rest = F.expr(f"array_join(filter(`{lines}`, (s, i) -> not exists(`{chunks}`, c -> i between c.first and c.last)), '')")
    if removed:
        out = out.withColumn(removed, F.coalesce(F.expr(f"transform(`{chunks}`, c -> {said_in})"), F.array().cast("array<string>")))
    out = out.withColumn(text_col, F.when(F.size(chunks) > 0, rest).otherwise(F.col(text_col)))
    return out.drop(parts, lines, chunks)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the text that is left, and the passages that were removed as copies."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, removed="removed_passages")
