"""Hash a dataset into Merkle trees, so that any row can be checked against one published root.

Every row is a leaf.  The leaves of a tree (say, of one source) stand in the order of their keys; each run
of ``FANOUT`` neighbours becomes one node on the next level, until one node is left.  The tops of all
trees, in the order of their names, form one more tree, whose top is the dataset's root.

Parents are built by a pivot: conditional aggregates spread the children of a run into one column per slot.
The columns joined together are what a parent hashes, and leaving out a row's own column gives its siblings.
A row's proof is the list of its siblings on every level; hashing upwards through it gives the root again
only if the row is unchanged.

Rows are numbered over all trees at once and grouped by parent, so a tree of any size is spread over
all tasks.  A null tree name is a tree of its own and comes first; null keys come last in their tree; rows with
equal keys are ordered by hash.  A null value hashes unlike an empty one.  No rows give no manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.operators.keys import assign_surrogate_keys
from wharfline.sources.warehouse import saved

FANOUT = 3

# Per level: the digests to the left and to the right within the run.
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the values, each with its length in bytes before it."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def pivot_runs(nodes: DataFrame) -> DataFrame:
    """The parents of (tree, size, place, node): their children in the columns s0, s1, ... and their own digest."""
    slots = [F.max(F.when(F.col("place") % FANOUT == s, F.col("node"))).alias(f"s{s}") for s in range(FANOUT)]
    runs = nodes.groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place")).agg(*slots)
    return runs.withColumn("digest", F.sha2(F.concat(*[F.coalesce(f"s{s}.digest", F.lit("")) for s in range(FANOUT)]), 256))


def spread_runs(runs: DataFrame) -> DataFrame:
    """One row per child again: (tree, place, node) with the child's ``steps``, its own and those of its parent."""
    children = []
    for own in range(FANOUT):
        before, after = (
            F.concat(F.lit(""), *[F.coalesce(f"s{s}.digest", F.lit("")) for s in others]) for others in (range(own), range(own + 1, FANOUT))
        )
        steps = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "steps")
        children.append(F.struct((F.col("place") * FANOUT + own).alias("place"), F.col(f"s{own}").alias("node"), steps.alias("steps")))
    keep = [c for c in runs.columns if c not in ("size", "place", "digest", "steps", *[f"s{s}" for s in range(FANOUT)])]
    spread = runs.select(*keep, F.explode(F.array(*children)).alias("child")).select(*keep, "child.*")
    return spread.where("node is not null")


def tree_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, lowest first, and the top of every tree as (tree, digest).

    ``leaves`` has (tree, size, place, node): the tree's number of leaves, the leaf's place from 0, and a
    struct with its ``digest``.  A tree of one leaf has no level.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = []
    tops = leaves.where("size = 1").select("tree", "node.digest")
    nodes = leaves.where("size > 1")
    while largest > 1:
        level = saved(pivot_runs(nodes), "merkle-level")
        levels.append(level)
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest"))
        nodes = level.where("size > 1").select("tree", "size", "place", F.struct("digest").alias("node"))
        largest = -(-largest // FANOUT)
    return levels, tops


def prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves as (tree, node, steps) and the columns of ``tops``, whose ``steps`` lead on from a tree's top."""
    proved = leaves.where("size = 1").select("tree", "node").join(tops, "tree")
    below = None
    for level in reversed(levels):
        begun = level.where("size = 1").join(tops, "tree")
        parents = begun if below is None else begun.unionByName(level.where("size > 1").join(below.drop("node"), ["tree", "place"]))
        below = spread_runs(parents)
    return proved if below is None else proved.unionByName(below.drop("place"))


def manifest(rows: DataFrame, tree: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot`` (the top of the row's tree), ``root`` and ``steps``, the row's proof.

    ``digest`` names the column that holds each row's own digest.  Columns of ``rows`` with any of the
    three new names must be renamed before.
    """
    node = F.struct(F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    # A name of its own for the null tree, which sorts before all others.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    named = rows.select(name.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("tie"), node.alias("node"))
    numbered = assign_surrogate_keys(named, "number", ["tree", "key", "tie"]).drop("key", "tie")
    sizes = saved(numbered.groupBy("tree").agg(F.count("*").alias("size"), F.min("number").alias("first")), "merkle-trees")
    leaves = numbered.join(sizes, "tree").select("tree", "size", (F.col("number") - F.col("first")).alias("place"), "node")
    levels, tops = tree_levels(leaves)

    # One tree more, over the tops.
    ordered = assign_surrogate_keys(tops, "number", ["tree"])
    inner = F.struct("digest", F.col("tree").alias("name")).alias("node")
    upper = ordered.select(F.lit("").alias("tree"), F.lit(sizes.count()).alias("size"), (F.col("number") - 1).alias("place"), inner)
    upper_levels, root = tree_levels(upper)
    proved = prove(upper, upper_levels, root.select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps")))
    subroots = proved.select(F.col("node.name").alias("tree"), F.col("node.digest").alias("subroot"), "root", "steps")
    return prove(leaves, levels, saved(subroots, "merkle-subroots")).select("node.row.*", "subroot", "root", "steps")


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(digest: Column, steps: str = "steps") -> Column:
    """The root that a row's digest leads to through the siblings in its proof."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
