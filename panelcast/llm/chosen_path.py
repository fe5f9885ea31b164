"""Jaccard self-join of word shingles by chosen paths (Christiani, Pagh and Sivertsen, 2018).

Texts with equal shingle sets are joined as one *node*. A run starts with all nodes in one bucket and splits it
recursively: each bucket samples ``1 / threshold`` signature places on average, and nodes that have the same shingle in
a sampled place go on together. Buckets that are small, or so alike that splitting cannot part them, are compared by
brute force, in tiles of bounded size. Runs are repeated until a pair at the threshold is found with the target recall.

Pairs are never rows. Each is judged in the first bucket that its nodes share, first by signature and then exactly, and
a tile reports one row per node: its number of links and the lowest node that they lead to. In a crowded bucket, the
pairs that lie in one clique need no comparison at all (see ``cliques``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.cliques import clique_links, find_cliques
from panelcast.llm.components import connected_components
from panelcast.llm.frames import (
    NULL_ID,
    ROW_KEY,
    select_keyed_texts,
    map_groups,
    stored,
    make_text_udf,
    with_struct_fields,
    with_temp_row_key,
)
from panelcast.llm.salting import salted_join
from panelcast.llm.shingles import SIGNATURE_LENGTH, SKETCH_SCHEMA, sketch
from panelcast.llm.tiles import CANDIDATE_SCHEMA, LINK_SCHEMA, screen, verify
from panelcast.operators.frames import union_by_name

# A bucket whose mean similarity reaches this share of the threshold is not split any further.
_DENSE_SHARE = 0.75
# The first runs are planned for paths of this depth. Deeper ones call for more runs.
_PLANNED_DEPTH = 4
# The share of the permitted misses that the comparison of signatures may cause.
_SCREEN_MISS_SHARE = 0.01
_BLOCK_SHINGLES = 400_000
_COPY_SALTS = 1024


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Every link is proved on the whole texts, and each true one is found with a probability of at least ``recall``.
    Buckets of up to ``bucket_limit`` nodes count as small, and a tile compares two blocks of about ``block_nodes``.
    Finding cliques takes several more jobs, so it is kept for buckets of over ``clique_limit`` nodes.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 2048
    block_nodes: int = 512
    clique_limit: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.25 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-6):
            raise ValueError(
                "The threshold must be from 0.25 to 1, and the recall above 0 and at most 0.999999"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return for every row ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it is similar to.

        A class holds all rows connected by links and is named by its lowest id, which is null only if all its ids are.
        Repeated rows link to each other. A null, empty or blank text links to nothing, a text of fewer than ``words``
        words only to texts of the same words. An empty table gives an empty result.
        """
        ids = {"doc_id": col("row_id"), "class_id": col("leader.row_id")}
        named = (nullif(value, lit(NULL_ID)).alias(name) for name, value in ids.items())
        return self._classify(docs).select(*named, "n_links")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Keep, unchanged, the row with the lowest id of each of the :meth:`classes`; of repeated rows, one."""
        keyed, key = with_temp_row_key(docs)
        leaders = (
            self._classify(docs)
            .filter(col("leader") == struct(*ROW_KEY))
            .select(*ROW_KEY)
            .toDF(*key)
        )
        return keyed.dropDuplicates(key).join(leaders, key, "left_semi").drop(*key)

    def runs_needed(self, depth: int) -> int:
        """The fewest runs in which a pair at the threshold stays together for ``depth`` splits with the recall."""
        agreement = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        extra, places = math.modf(1 / self.threshold)
        survival = np.ones(len(agreement))
        for _ in range(depth):
            lost = 1 - agreement * survival
            survival = 1 - lost**places * (1 - extra + extra * lost)
        permitted = (1 - self.recall) * (1 - _SCREEN_MISS_SHARE)
        return next(
            runs
            for runs in count(1)
            if self._agreement_odds() @ (1 - survival) ** runs <= permitted
        )

    def _agreement_odds(self) -> np.ndarray:
        """How likely the signatures of a pair at the threshold are to agree in 0, 1, 2, ... places."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Per row, its key, the key of its class's ``leader`` and ``n_links``."""
        texts = select_keyed_texts(docs)
        own_key = struct(*ROW_KEY)
        sketched = with_struct_fields(
            texts,
            make_text_udf(partial(sketch, words=self.words), SKETCH_SCHEMA)("text"),
        )
        rows = stored(sketched.drop("text")).withColumn(
            "salt", pmod(F.hash(*ROW_KEY), lit(_COPY_SALTS))
        )
        grouped = rows.filter("size > 0").groupBy("digest", "size", "signature")
        distinct = grouped.agg(
            F.count("*").alias("copies"),
            F.min(own_key).alias("first"),
            collect_set("salt").alias("salts"),
        )
        nodes = stored(distinct.withColumn("node", monotonically_increasing_id()))

        found = stored(self._links(nodes, texts))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        related = stored(
            nodes.select("node", "digest", "copies", "first", "salts")
            .join(links, "node", "left")
            .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
            .filter("n_links > 0")
            .join(connected_components(found.select("node", "root")), "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        leaders = stored(
            related.groupBy("root").agg(
                F.min("first").alias("leader"), F.count("*").alias("members")
            )
        )
        led = salted_join(
            related, leaders, "root", "node", sizes=leaders.drop("leader")
        )
        # A node's result is repeated for each salt that its copies have, so that they need not meet in one task.
        salted = led.select(
            "digest", explode("salts").alias("salt"), "leader", "n_links"
        )
        return rows.join(salted, ["digest", "salt"], "left").select(
            *ROW_KEY,
            coalesce("leader", own_key).alias("leader"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def _links(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Rows of ``LINK_SCHEMA``, several per node, in which every link is counted once at each of its ends."""
        leaves = self._leaves(nodes)
        is_crowded = col("members") > self.clique_limit
        seats = leaves.filter(~is_crowded).selectExpr(
            "path",
            "node",
            "pmod(xxhash64(node), blocks) AS block",
            "blocks AS reach",
            "bigint(NULL) AS clique",
        )
        crowded = leaves.filter(is_crowded).select("path", "node")
        if crowded.count() == 0:
            return self._compare(seats, nodes, texts)
        cliques = find_cliques(
            crowded,
            stored(_attach_node_texts(crowded, nodes, texts)),
            self.words,
            self.threshold,
        )
        members = crowded.join(nodes.select("node", "size"), "node").join(
            cliques, "node", "left"
        )
        compared = self._compare(
            seats.unionByName(self._seat_around_core(stored(members))), nodes, texts
        )
        return compared.unionByName(clique_links(cliques))

    def _leaves(self, nodes: DataFrame) -> DataFrame:
        """Do runs, many at a time, until there are enough for the deepest path that any of them took."""
        leaves, done, depth = [], 0, _PLANNED_DEPTH
        while done < (needed := self.runs_needed(depth)):
            runs = nodes.withColumn(
                "run", explode(sequence(lit(done), lit(needed - 1)))
            )
            levels = list(
                self._descend(
                    runs.withColumn("path", xxhash64("run", lit(self.seed))), nodes
                )
            )
            leaves = [*leaves, *levels]
            done = needed
            depth = max(depth, len(levels))
        return union_by_name(leaves)

    def _descend(self, frontier: DataFrame, nodes: DataFrame) -> Iterator[DataFrame]:
        """Split buckets level by level. For each level, yield the members of the buckets that end there."""
        measures = F.count("*").alias("members"), self._blocks(
            F.count("*"), F.sum("size")
        ).alias("blocks")
        is_small = col("members") <= self.bucket_limit
        leaf = ("path", "node", "members", "blocks")
        while True:
            members = self._split(frontier)
            buckets = stored(
                members.groupBy("path").agg(*measures).filter("members > 1")
            )
            join_by_path = partial(
                salted_join,
                key="path",
                spread_by="node",
                sizes=buckets.select("path", "members"),
            )
            placed = stored(join_by_path(members.drop("size"), buckets))
            if buckets.filter(~is_small).isEmpty():
                yield placed.select(*leaf)
                return
            large = stored(
                placed.filter(~is_small).join(
                    nodes.select("node", "size", "signature"), "node"
                )
            )
            similarities = large.groupBy("path").agg(_mean_similarity().alias("mean"))
            dense = stored(
                similarities.filter(col("mean") >= _DENSE_SHARE * self.threshold)
            )
            ended = placed.filter(is_small), join_by_path(large, dense, how="left_semi")
            yield union_by_name(part.select(*leaf) for part in ended)
            frontier = join_by_path(large, dense, how="left_anti")

    def _split(self, members: DataFrame) -> DataFrame:
        """Extend each path by the member's shingle in every place that the path samples."""
        extra, places = math.modf(1 / self.threshold)
        draws = f"{int(places)} + int(pmod(xxhash64(path), {2**20}) < {round(extra * 2**20)})"
        shingle = f"signature[int(pmod(xxhash64(path, draw), {SIGNATURE_LENGTH}))]"
        drawn = members.selectExpr(
            "path",
            "node",
            "size",
            "signature",
            f"explode(sequence(1, {draws})) AS draw",
        )
        return drawn.selectExpr(
            f"xxhash64(path, draw, {shingle}) AS path", "node", "size"
        )

    def _blocks(self, members: Column, shingles: Column) -> Column:
        """How many blocks so many nodes with so many shingles need."""
        return F.least(
            ceil(greatest(members / self.block_nodes, shingles / _BLOCK_SHINGLES)),
            members,
        )

    def _seat_around_core(self, members: DataFrame) -> DataFrame:
        """Put each bucket's largest clique, its core, into the last blocks, which meet only the blocks before them."""
        parts = members.groupBy("path", "clique").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")
        )
        core = expr(
            "max(struct(nvl2(clique, n, 0) AS n, nvl2(clique, size, 0) AS size, clique)) AS core"
        )
        totals = parts.groupBy("path").agg(
            F.sum("n").alias("n"), F.sum("size").alias("shingles"), core
        )
        blocks = {
            "inner": self._blocks(col("core.n"), col("core.size")),
            "outer": self._blocks(expr("n - core.n"), expr("shingles - core.size")),
        }
        buckets = stored(totals.withColumns(blocks))
        in_core = col("clique") == col("core.clique")
        draw = xxhash64("node")
        inner = col("inner")
        outer = col("outer")
        block = when(in_core, outer + pmod(draw, inner)).otherwise(pmod(draw, outer))
        reach = when(in_core, outer).otherwise(outer + inner)
        seated = salted_join(
            members, buckets, "path", "node", sizes=buckets.select("path", "n")
        )
        return seated.select(
            "path", "node", block.alias("block"), reach.alias("reach"), "clique"
        )

    def _compare(
        self, seats: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Screen every tile by signatures, then fetch the texts of the nodes that may have a link and verify them.

        A seat puts a node into a ``block`` of a bucket and has it meet the first ``reach`` blocks there. Its ``clique``
        counts as a bucket before all others, so pairs within a clique are left out.
        """
        earlier = F.filter("leaves.path", lambda path: path < col("leaf.path"))
        tile = xxhash64(
            "leaf.path", F.least("block", "other"), greatest("block", "other")
        )
        tiles = (
            seats.groupBy("node")
            .agg(
                collect_list(struct("path", "block", "reach")).alias("leaves"),
                F.max("clique").alias("clique"),
            )
            .join(nodes.select("node", "signature"), "node")
            .withColumn("leaf", explode("leaves"))
            .filter("leaf.reach > 0")
            .withColumn("block", col("leaf.block"))
            .withColumn(
                "earlier", nvl2("clique", array_append(earlier, col("clique")), earlier)
            )
            .withColumn("other", explode(sequence(lit(0), col("leaf.reach") - 1)))
            .select(
                tile.alias("tile"), "node", "block", "other", "signature", "earlier"
            )
        )
        least = int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()),
                (1 - self.recall) * _SCREEN_MISS_SHARE,
            )
        )
        candidates = stored(
            map_groups(
                tiles, "tile", partial(screen, min_agreement=least), CANDIDATE_SCHEMA
            )
        )
        exact = partial(verify, words=self.words, threshold=self.threshold)
        return map_groups(
            candidates.join(_attach_node_texts(candidates, nodes, texts), "node"),
            "tile",
            exact,
            LINK_SCHEMA,
        )


def _attach_node_texts(
    wanted: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Each node that occurs among the wanted rows, once, with its ``copies`` and the ``text`` of the first of them."""
    chosen = nodes.join(wanted.select("node").distinct(), "node").select(
        "node", "copies", "first.*"
    )
    return texts.join(chosen, list(ROW_KEY)).drop(*ROW_KEY).dropDuplicates(["node"])


def _mean_similarity() -> Column:
    """Estimate a group's mean similarity: one bit of two signature values is correlated just when they are equal."""
    leanings = (
        F.pow(2 * avg(col("signature")[place].bitwiseAND(1)) - 1, 2)
        for place in range(SIGNATURE_LENGTH)
    )
    return (
        aggregate(array(*leanings), lit(0.0), lambda total, leaning: total + leaning)
        / SIGNATURE_LENGTH
    )
