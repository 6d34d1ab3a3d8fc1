"""Connected components, for links given as pairs of nodes or as records that share grouping keys.

Links are rewired until every node points at the smallest node of its component (alternating
large-star and small-star steps; Kiveris et al., "Connected Components in MapReduce and Beyond").
The number of steps grows with the logarithm of the longest chain, and they go on until nothing
changes.  Only minimums per node are grouped, so a node with many links is pre-aggregated before the
shuffle.  Each step's links are written to the session's checkpoint folder: the lineage stays one
step deep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.sources.warehouse import saved


def _rewired(links: DataFrame, near: Column, far: Column) -> DataFrame:
    """Point ``far`` (and, with its lower neighbours at hand, ``near``) at the smallest node around ``near``."""
    pairs = links.select(near.alias("near"), far.alias("far"))
    lowest = pairs.groupBy("near").agg(F.min("far").alias("low")).select("near", F.least("near", "low").alias("low"))
    return pairs.join(lowest, "near")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    Null nodes link nothing; repeated links and links of a node to itself do no harm.
    """
    a, b = F.col(left), F.col(right)
    # Every link runs from its larger node to its smaller.
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    seen = None
    while True:
        both = edges.select("hi", "lo").union(edges.select("lo", "hi"))
        large = _rewired(both, F.col("hi"), F.col("lo")).where("far > near").select(F.col("far").alias("hi"), F.col("low").alias("lo"))
        small = _rewired(large.distinct(), F.col("hi"), F.col("lo"))
        small = small.select(F.explode(F.array("near", "far")).alias("hi"), F.col("low").alias("lo"))
        edges = saved(small.where("hi != lo").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state


def connected_labels(df: DataFrame, node: str, groupings: Sequence[Sequence[Column]]) -> DataFrame:
    """Return (node, label) where label is the smallest node id connected to ``node``.

    Records that agree on all columns of any grouping are linked; a key with a NULL part links
    nothing.  No pairs within a group are formed: each member is linked to the group's smallest.
    """
    keyed = saved(
        df.select(
            F.col(node).alias("node"),
            *[F.struct(*[c.alias(f"k{j}") for j, c in enumerate(g)]).alias(f"g{i}") for i, g in enumerate(groupings)],
        ),
        "linked-records",
    )
    links = None
    for i, grouping in enumerate(groupings):
        present = keyed.where(" and ".join(f"g{i}.k{j} is not null" for j in range(len(grouping))))
        lowest = present.groupBy(f"g{i}").agg(F.min("node").alias("low"))
        pairs = present.join(lowest, f"g{i}").select("node", "low")
        links = pairs if links is None else links.union(pairs)
    components = connected_components(links, "node", "low")
    labels = keyed.select("node").distinct().join(components, "node", "left")
    return labels.select("node", F.coalesce("component", "node").alias("label"))
