"""Main-text extraction by wrapper induction.

A host's pages are aligned one at a time with a growing *wrapper* tree using simple tree matching (Yang, 1991). Text
shared by aligned nodes is the host's template. Nodes whose text varies are slots, and the article is the region where
the variable text is concentrated; slots elsewhere hold rotating adverts, teasers and comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from panelcast.llm.arrays import block_bounds, byte_lengths
from panelcast.llm.dom import TEXT_BLOCK_TAGS, TEXT_TAG, Node, parse_html
from panelcast.llm.frames import text_or_empty
from panelcast.llm.tree_matching import Shape, TreeMatcher
from panelcast.operators.lookup import join_lookup

# A block is constant if it appears in its slot on at least this fraction of the slot's pages, and on at least two.
CONSTANT_SHARE = 0.8
# Two or three articles may share a line by chance, so body text is only removed if it repeats on this many pages.
MIN_EVIDENCE_PAGES = 4
# Exponent applied to the length of a run of variable text, so an article outweighs many short comments or teasers.
RUN_EXPONENT = 2
# The article search descends into a slot that has at least this fraction of the weight, averaged over pages.
DOMINANT_SHARE = 0.6
# A slot whose link density exceeds this threshold is treated as a menu.
MENU_LINK_SHARE = 0.8

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, cohort_bytes: int = 2**23
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, with blocks separated by blank lines.

    Each host is hash-partitioned into cohorts of up to roughly ``cohort_pages`` pages and ``cohort_bytes`` bytes. Each
    cohort induces its own wrapper, so all pages contribute and a skewed host is spread across many tasks. A page with a
    null url, or the only page of its host, is extracted using its own structure alone. Null or empty HTML gives empty
    text, duplicate pages count once in template detection, and an empty input gives an empty result.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cohort in _iter_cohorts(batches, 2 * cohort_pages, 2 * cohort_bytes):
            texts = extract_cohort_texts([page["html"] for page in cohort])
            schema = pa.schema(
                {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
            )
            yield pa.RecordBatch.from_pylist(
                [{**page, "text": text} for page, text in zip(cohort, texts)], schema
            )

    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    page_columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    pages = pages.select(*page_columns, host.alias("host"))
    n_cohorts = ceil(
        greatest(count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes)
    )
    large_hosts = (
        pages.groupBy("host").agg(n_cohorts.alias("cohorts")).filter("cohorts > 1")
    )
    cohort = pmod(xxhash64("page_id", "url", "html"), coalesce("cohorts", lit(1)))
    partitioned = (
        join_lookup(pages, large_hosts, ["host"])
        .withColumn("cohort", cohort)
        .repartition("host", "cohort")
    )
    sorted_pages = partitioned.sortWithinPartitions("host", "cohort", "page_id", "url")
    return sorted_pages.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_cohort_texts(htmls: Sequence[str | None]) -> list[str]:
    """Induce a wrapper from pages of the same host and return the main text of each page."""
    wrapper, seen = Slot(Node("html").label), set()
    pages = [AlignedPage.of(parse_html(html), wrapper) for html in htmls]
    for page in pages:
        if (
            content := tuple(
                block for run in page.runs(page.root) for block in run.blocks
            )
        ) not in seen:
            seen.add(content)
            page.record()
    for page in pages:
        page.weigh(page.root)
    return ["\n\n".join(page.main_blocks(len(seen))) for page in pages]


@dataclass(eq=False)
class Slot:
    """A wrapper node, with text statistics accumulated from the page nodes aligned to it."""

    label: tuple[str, frozenset[str]]
    children: list[Slot] = field(default_factory=list)
    example: str | None = None
    pages: int = 0
    pages_with: Counter[str] = field(default_factory=Counter)
    characters: int = 0
    link_characters: int = 0
    weights: list[float] = field(default_factory=list)

    @cached_property
    def weight(self) -> float:
        return fmean(self.weights)

    def is_constant(self, block: str, min_pages: int = 2) -> bool:
        return self.pages_with[block] >= max(min_pages, CONSTANT_SHARE * self.pages)

    @property
    def is_menu(self) -> bool:
        return self.link_characters > MENU_LINK_SHARE * self.characters

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


def simple_tree_matching(wrapper: Slot, root: Node) -> dict[Node, Slot]:
    """Return the maximum-weight matching of nodes to slots that preserves labels, ancestry and order.

    A pair has weight 1, or 2 if its texts are equal.
    """
    examples = {slot: slot.example for slot in wrapper.walk()}
    first_blocks = {node: next(iter(node.blocks), None) for node in root.walk()}
    # Text found on only one side adds no weight, and dropping it lets most paragraphs share the same shape.
    shared_texts = set(examples.values()).intersection(first_blocks.values())
    matcher = TreeMatcher()
    shapes: dict[Slot | Node, Shape] = {}
    for tree, text in reversed((examples | first_blocks).items()):
        children = tuple(shapes[child] for child in tree.children)
        shapes[tree] = matcher.shape(
            tree.label, text if text in shared_texts else None, children
        )

    def iter_matches(slot: Slot, node: Node) -> Iterator[tuple[Node, Slot]]:
        yield node, slot
        for slot_index, node_index in matcher.align(
            shapes[slot].children, shapes[node].children
        ):
            yield from iter_matches(
                slot.children[slot_index], node.children[node_index]
            )

    return dict(iter_matches(wrapper, root)) if wrapper.label == root.label else {}


@dataclass(frozen=True)
class AlignedPage:
    """A parsed page with its node-to-slot mapping and the nodes marked as boilerplate (``furniture``)."""

    root: Node
    slots: dict[Node, Slot]
    furniture: frozenset[Node]

    @classmethod
    def of(cls, root: Node, wrapper: Slot) -> AlignedPage:
        """Align a page with the wrapper, inserting a new slot into the wrapper for each unmatched node."""
        slots = simple_tree_matching(wrapper, root)
        for parent in root.walk():
            siblings, position = slots[parent].children, 0
            for node in parent.children:
                if node not in slots:
                    slots[node] = Slot(
                        node.label, example=next(iter(node.blocks), None)
                    )
                    siblings.insert(position, slots[node])
                position = siblings.index(slots[node], position) + 1
        boilerplate = (node for node in root.walk() if node.is_marked_as_furniture)
        return cls(
            root,
            slots,
            frozenset(
                node for node in boilerplate if not _is_page_container(node, root)
            ),
        )

    def record(self) -> None:
        for node, slot in self.slots.items():
            slot.pages += 1
            slot.pages_with.update(set(node.blocks))
            slot.characters += sum(map(len, node.blocks))
            slot.link_characters += node.link_characters

    def weigh(self, node: Node) -> float:
        """Return the variable-text weight of a subtree on this page, recording each node's weight in its slot."""
        weight = (
            self._varying(node) ** RUN_EXPONENT
            if node.tag == TEXT_TAG
            else sum(map(self.weigh, self._parts(node)))
        )
        self.slots[node].weights.append(weight)
        return weight

    def runs(self, node: Node) -> Iterator[Node]:
        """Yield the text runs of a subtree in document order, skipping boilerplate."""
        if node.tag == TEXT_TAG:
            yield node
        for child in self._parts(node):
            yield from self.runs(child)

    def main_blocks(self, n_pages: int) -> list[str]:
        """Return the text blocks of the article region, excluding template text and menus."""
        headings, region = self._find_article()
        body_nodes = {region, *region.children}.union(
            *(n.children for n in region.walk() if n.tag == "h1")
        )
        runs = [
            run
            for run in self.runs(region)
            if run in body_nodes or not self.slots[run].is_menu
        ]
        # If most of an article is constant, the pages are near-duplicates and repeats are weak evidence of a template.
        is_near_duplicate = 2 * self._varying(region) < sum(
            run.characters() for run in runs
        )
        strict_min = MIN_EVIDENCE_PAGES * (2 if is_near_duplicate else 1)
        relaxed_min = (
            strict_min if is_near_duplicate else min(max(2, n_pages), strict_min)
        )
        thresholds = [(run, strict_min) for run in headings]
        thresholds += [
            (
                run,
                strict_min if run in body_nodes or self._varying(run) else relaxed_min,
            )
            for run in runs
        ]
        return [
            text
            for run, min_pages in thresholds
            for text in run.blocks
            if not self.slots[run].is_constant(text, min_pages)
        ]

    def _find_article(self) -> tuple[list[Node], Node]:
        """Descend towards the variable text and return the ``h1`` runs along the path and the article region."""
        headings, node = [], self.root
        while node.tag != "article" and (child := self._leading_child(node)):
            preceding = node.children[: node.children.index(child)]
            headings += [
                run
                for elem in preceding
                if elem.tag == "h1"
                for run in self.runs(elem)
                if self._varying(run)
            ]
            node = child
        return [] if _contains_any_tag(node, "h1") else headings, node

    def _leading_child(self, node: Node) -> Node | None:
        weights = {
            child: self.slots[child].weight
            for child in self._parts(node)
            if self._varying(child)
        }
        for landmark in ("main", "article", "h1"):
            candidates = [
                child for child in self._parts(node) if self._leads_to(child, landmark)
            ]
            if len(candidates) == 1:
                return candidates[0]
        best = max(weights, key=weights.get, default=None)
        if not best or weights[best] < DOMINANT_SHARE * sum(weights.values()):
            return None
        has_content_siblings = any(
            child.tag == TEXT_TAG
            and node is not self.root
            or child.label == best.label
            and _is_article_section(best)
            for child in weights
            if child is not best
        )
        is_prose = best.tag in TEXT_BLOCK_TAGS or best.tag in (
            TEXT_TAG,
            "h1",
            "ul",
            "ol",
            "dl",
            "figure",
        )
        is_data_table = best.tag == "table" and not _contains_any_tag(best, "td")
        return None if is_prose or is_data_table or has_content_siblings else best

    def _leads_to(self, node: Node, landmark: str) -> bool:
        """Return whether a subtree contains the ``landmark`` element outside boilerplate.

        For ``h1``, the subtree must also contain variable body text in addition to the heading.
        """
        if landmark == "h1":
            heading_length = sum(
                self._varying(descendant)
                for descendant in node.walk()
                if descendant.tag == "h1"
            )
            return 0 < 3 * heading_length < self._varying(node)
        return node.tag == landmark or any(
            self._leads_to(child, landmark) for child in self._parts(node)
        )

    def _parts(self, node: Node) -> list[Node]:
        return [child for child in node.children if child not in self.furniture]

    def _varying(self, node: Node) -> int:
        """Count the characters in a subtree, excluding constant text and menus."""
        run_slots = ((run, self.slots[run]) for run in self.runs(node))
        return sum(
            len(b)
            for run, slot in run_slots
            if not slot.is_menu
            for b in run.blocks
            if not slot.is_constant(b)
        )


def _contains_any_tag(node: Node, *tags: str) -> bool:
    return any(descendant.tag in tags for descendant in node.walk())


def _is_article_section(node: Node) -> bool:
    """Return whether a node with same-label siblings is an article section or paragraph rather than a layout region."""
    is_paragraph = sum(len(descendant.blocks) for descendant in node.walk()) == 1
    return node.tag != "article" and (
        node.tag == "section" or bool(node.names) or is_paragraph
    )


def _is_page_container(node: Node, root: Node) -> bool:
    """Return whether a node wraps the main content and so must not be treated as boilerplate.

    Examples are a page-wide form or a container with a class such as ``has-sidebar``.
    """
    is_container_tag = node.tag in ("div", "form", "section", "main", "article")
    return (
        is_container_tag
        and _contains_any_tag(node, "h1", "main")
        and 2 * node.characters() > root.characters()
    )


def _iter_cohorts(
    batches: Iterator[pa.RecordBatch], max_pages: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group sorted rows into cohorts, splitting any that duplicate rows have made too large."""
    chunks = (
        batch[a:b]
        for batch in batches
        for a, b in block_bounds(byte_lengths(batch["html"]) + 1, 2**20)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for (host, _), group in groupby(pages, itemgetter("host", "cohort")):
        cohort, size = [], 0
        for page in group:
            cohort.append(page)
            size += len(page["html"])
            if not host or len(cohort) >= max_pages or size >= max_bytes:
                yield cohort
                cohort, size = [], 0
        if cohort:
            yield cohort
