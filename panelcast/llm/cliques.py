"""Cliques of near copies, found without comparing their pairs.

The Jaccard distance is a metric. Sets that lie within half the permitted distance of one *pivot* are therefore all
linked to each other, and their links can be counted from one comparison per set. A page that recurs millions of times
with another date or counter thus costs linear work.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from panelcast.llm.arrays import BLOCK_BYTES, block_bounds, byte_lengths
from panelcast.llm.frames import stored
from panelcast.llm.salting import salted_join
from panelcast.llm.shingles import jaccard_similarities


def find_cliques(
    members: DataFrame, spelled: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for the nodes that lie close enough to their pivot.

    ``members`` has a ``path`` and a ``node`` per place in a crowded bucket, and ``spelled`` each such node's ``copies``
    and ``text``. The choice of pivots decides how large the cliques are, but never makes a false one.
    """

    @arrow_udf("double")
    def similarity(texts: pa.Array, others: pa.Array) -> pa.Array:
        bounds = block_bounds(byte_lengths(texts) + byte_lengths(others), BLOCK_BYTES)
        return pa.concat_arrays(
            [
                pa.array(jaccard_similarities(texts[a:b], others[a:b], words))
                for a, b in bounds
            ]
        )

    followers = stored(_choose_pivots(members, spelled))
    sizes = stored(followers.groupBy("clique").count())
    pivots = spelled.selectExpr("node AS clique", "text AS pivot_text").join(
        sizes, "clique", "left_semi"
    )
    paired = salted_join(
        spelled.join(followers, "node"), pivots, "clique", "node", sizes=sizes
    )
    # Otherwise the filter would be pushed into the condition of the join.
    measured = paired.withColumn(
        "similarity", similarity.asNondeterministic()("text", "pivot_text")
    )
    return stored(
        measured.filter(col("similarity") > (1 + threshold) / 2).select(
            "node", "copies", "clique"
        )
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Per node, the ``links`` to the copies of all other nodes of its clique, and the clique's lowest as ``root``."""
    measures = (
        count("*").alias("members"),
        F.sum("copies").alias("total"),
        F.min("node").alias("root"),
    )
    totals = stored(cliques.groupBy("clique").agg(*measures))
    summed = salted_join(
        cliques, totals, "clique", "node", sizes=totals.select("clique", "members")
    )
    return summed.selectExpr("node", "total - copies AS links", "root")


def _choose_pivots(members: DataFrame, spelled: DataFrame) -> DataFrame:
    """Give each node the most central one that shares a bucket with it.

    The closer a text is to what its group has in common, the more of the group's buckets it falls into.
    """
    traits = spelled.selectExpr(
        "node", "struct(copies, -octet_length(text), xxhash64(text)) AS ties"
    )
    ranks = (
        members.groupBy("node")
        .count()
        .join(traits, "node")
        .selectExpr("node", "struct(count, ties, node) AS rank")
    )
    best = stored(
        members.join(ranks, "node")
        .groupBy("path")
        .agg(F.max("rank").alias("rank"), count("*").alias("n"))
    )
    offered = salted_join(members, best, "path", "node", sizes=best.drop("rank"))
    return offered.groupBy("node").agg(F.max("rank")["node"].alias("clique"))
