"""Find credentials in texts and tell copied examples from live-looking ones by who owns them.

Spans of four kinds are certain enough to report wherever they occur: assignments to a name such as
``password``, cloud access keys, long runs of hexadecimal digits, and tokens with a provider's prefix.
Long mixed runs of letters and digits ("loose") are only candidates.  All values are hashed, and each
hash is counted over the distinct repositories and owners that hold it in the whole corpus.  A value that several
owners hold is an example that people copy; one that stays with its owner looks live.  Loose candidates are
reported only if they look live.

Offsets count characters, ends are exclusive.  A null text has no spans.  Rows without an owner
share one unnamed owner; the same holds for repositories.  Repeated rows are reported each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import table
from wharfline.sources.warehouse import saved

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind, pattern, group that holds the secret, least characters in that group; the order ranks spans with equal starts.
KINDS = [
    ("assign", ASSIGN, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("provider", r"(?:gh[pousr]_|github_pat_|glpat-|sk_live_|xox[abprs]-|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
    ("loose", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
]
BASE_KINDS = ["assign", "access", "hex"]
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"

# A value held by this many owners is an example.
EXAMPLE_OWNERS = 3

SPAN = "struct<start:int,rank:int,kind:string,end:int,hash:string>"


def kind_spans(text: str, rank: int) -> tuple[Column, Column, Column]:
    """Matches of a kind, the secrets in them, and the text between matches."""
    _, pattern, group, _ = KINDS[rank]
    matches = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return matches, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(group)), F.split(text, pattern, -1)


def find_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``spans``: all spans of all kinds, in order of start and kind."""
    out = docs
    for rank, (kind, _, group, least) in enumerate(KINDS):
        found, secrets, between = kind_spans(text_col, rank)
        out = out.withColumn("found", found)
        some = F.size("found") > 0
        out = out.withColumn("secrets", F.when(some, secrets) if group else F.col("found")).withColumn("between", F.when(some, between))
        # Each match starts where the text before it ends; positions add up from match to match.
        placed = F.expr(
            f"aggregate(sequence(0, size(found) - 1), struct(0 as at, cast(array() as array<{SPAN}>) as spans), (a, i) -> struct("
            f"a.at + length(between[i]) + length(found[i]) as at, concat(a.spans, array(struct(a.at + length(between[i]) as start, "
            f"{rank} as rank, '{kind}' as kind, a.at + length(between[i]) + length(found[i]) as end, sha2(secrets[i], 256) as hash))) as spans), a -> a.spans)"
        )
        long_enough = F.expr(f"transform(secrets, s -> length(s) >= {least}" + (f" and s rlike '{MIXED}')" if kind == "loose" else ")"))
        out = out.withColumn("placed", F.when(some, placed)).withColumn("valid", F.when(some, long_enough))
        out = out.withColumn(kind, F.coalesce(F.expr("filter(placed, (s, i) -> valid[i])"), F.array().cast(f"array<{SPAN}>")))
    certain = F.concat(*[kind for kind, *_ in KINDS[:-1]])
    out = out.withColumn("certain", certain)
    apart = F.expr("filter(loose, s -> not exists(certain, c -> c.start < s.end and s.start < c.end))")
    return out.withColumn("spans", F.array_sort(F.concat("certain", apart)))


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each hash, from rows of (hash, repository, owner)."""
    held = spans.groupBy("hash", "owner", "repository").count()
    owners = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.sum("count").alias("copies"))
    return owners.groupBy("hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("copies").alias("copies")
    )


def scan_secrets(
    docs: DataFrame, id_col: str, text_col: str, owner: Column, repository: Column, example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """Per row of ``docs``: ``key`` and ``spans``, each with its value's hash, owners, repositories and ``live``."""
    texts = docs.select(
        docs[id_col].alias("key"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.coalesce(owner, F.lit("")).alias("owner"),
        F.coalesce(repository, F.lit("")).alias("repository"),
    )
    columns = [F.monotonically_increasing_id().alias("row"), "key", "owner", "repository", "spans"]
    found = saved(find_spans(texts, "text").select(columns), "secret-spans")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn("hash", F.col("span.hash"))
    judged = each.join(ownership(each), "hash").withColumn("live", F.col("owners") < example_owners)
    reported = judged.where("live or span.kind != 'loose'").groupBy("row").agg(
        F.array_sort(
            F.collect_list(F.struct("span.start", "span.rank", "span.kind", "span.end", "hash", "owners", "repositories", "live"))
        ).alias("spans")
    )
    return found.drop("spans", "owner", "repository").join(reported, "row", "left").drop("row")


def span_list(spans: str) -> Column:
    return F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"), ",")


def secrets_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts and places of its secrets, and how many look live.

    A document's source stands for the owner, and what a source holds in one language for a repository.
    """
    docs = table(spark, source_dir, "documents")
    found = scan_secrets(docs, "doc_id", "text", docs["source"], F.concat_ws("/", docs["source"], docs["lang"]))
    found = found.withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)))
    base = found.withColumn("base", F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS)))
    return base.select(
        F.col("key").alias("doc_id"),
        *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint) as n_{k}") for k in BASE_KINDS],
        F.sha2(span_list("base"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).alias("n_examples"),
    )
