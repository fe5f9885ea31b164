"""Brute-force pairwise comparison within the tiles of a similarity join: signature filtering, then exact verification.

A tile compares the nodes in one ``block`` of a bucket with those in the ``other`` block, which may be the same one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    block_bounds,
    run_offsets,
    utf8_bytes,
)
from panelcast.llm.shingles import intersection_sizes, shingle_sets

CANDIDATE_SCHEMA = "tile long, node long, seat long, partners binary"
LINK_SCHEMA = "node long, links long, root long"


def screen(tiles: pa.RecordBatch, min_agreement: int) -> Iterator[pa.RecordBatch]:
    """Find the candidate pairs in each tile by comparing signatures.

    Each node with a candidate gets a tile-local index (``seat``) and a bitmask of its candidates' indices
    (``partners``). A pair is skipped if its signatures match in fewer than ``min_agreement`` positions, or if the two
    nodes also share an ``earlier`` bucket.
    """
    signatures = (
        tiles["signature"].flatten().to_numpy().astype(np.uint8).reshape(len(tiles), -1)
    )
    block = tiles["block"].to_numpy()
    other = tiles["other"].to_numpy()
    earlier = RaggedArray.of_lists(tiles["earlier"])
    row_indices, local_indices, bitmasks = [], [], []
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
        is_candidate = _count_signature_matches(signatures[start:stop]) >= min_agreement
        is_candidate &= block[start:stop, None] == other[start:stop]
        np.fill_diagonal(is_candidate, False)
        if is_candidate.any():
            is_candidate &= intersection_sizes(earlier.slice(start, stop)) == 0
        if len(candidates := np.flatnonzero(is_candidate.any(axis=1))):
            row_indices.extend(start + candidates)
            local_indices.extend(range(len(candidates)))
            bitmasks.extend(
                map(
                    bytes,
                    np.packbits(is_candidate[np.ix_(candidates, candidates)], axis=1),
                )
            )
    if row_indices:
        selected = tiles.select(["tile", "node"]).take(row_indices)
        yield selected.append_column("seat", pa.array(local_indices)).append_column(
            "partners", pa.array(bitmasks)
        )


def verify(
    tiles: pa.RecordBatch, words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by the exact Jaccard similarity of their shingle sets.

    For each node, report the total ``copies`` of its verified matches and its component root within the tile.
    """
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    for first, last in block_bounds(
        np.diff(utf8_bytes(tiles["text"]).offsets[tile_offsets]), BLOCK_BYTES
    ):
        batch = tiles[tile_offsets[first] : tile_offsets[last]].sort_by(
            [("tile", "ascending"), ("seat", "ascending")]
        )
        shingles = shingle_sets(batch["text"], words)
        bitmasks = utf8_bytes(batch["partners"])
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        links = []
        roots = []
        for start, stop in pairwise(
            (tile_offsets[first : last + 1] - tile_offsets[first]).tolist()
        ):
            tile_sets = shingles.slice(start, stop)
            masks = bitmasks.slice(start, stop).values.reshape(stop - start, -1)
            overlap = intersection_sizes(tile_sets)
            is_similar = (
                overlap / (tile_sets.lengths[:, None] + tile_sets.lengths - overlap)
                >= threshold
            )
            adjacency = is_similar & np.unpackbits(
                masks, axis=1, count=len(tile_sets)
            ).view(bool)
            links.append(adjacency @ copies[start:stop])
            roots.append(_component_roots(adjacency, nodes[start:stop]))
        yield pa.record_batch(
            {
                "node": nodes,
                "links": np.concatenate(links),
                "root": np.concatenate(roots),
            }
        )


def _count_signature_matches(signatures: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of signatures."""
    transposed = np.ascontiguousarray(signatures.T)
    chunks = (
        transposed[:, start : start + 16, None]
        for start in range(0, len(signatures), 16)
    )
    return np.concatenate(
        [
            (chunk == transposed[:, None]).view(np.uint8).sum(0, dtype=np.uint8)
            for chunk in chunks
        ]
    )


def _component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given a symmetric adjacency matrix."""
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(nodes)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component], unvisited = nodes[component].min(), unvisited & ~component
    return roots
