"""An exact Hamming self-join through a Gray-order hierarchical index (Tang et al., 2015).

Neighbours in Gray order share most of their leading bits, even across the boundaries at which
binary order flips them all. So consecutive fingerprints are grouped into nodes, and those into
parent nodes, each storing the bit pattern common to all its descendants. A search accumulates the
distance from these patterns as it descends and prunes a subtree once that exceeds the radius.

The levels above the pages are DataFrames, which Spark self-joins to find candidate page pairs.
The levels inside a page are in-memory arrays in the task that searches it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import (
    lookup,
    salted_inner_join,
    salt_skewed_keys,
    spread,
)
from tickerloom.operators.ordering import with_row_numbers
from tickerloom.scratch import materialise, materialise_counted

# A small fanout prunes best inside a page. Above the pages, a large fanout saves joins.
PAGE_FANOUT = 4
PROBE_BATCH_SIZE = 256


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, minus 2^63 so it sorts as a bigint."""
    return F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    ).bitwiseXOR(-(2**63))


class IndexPage:
    """The lower levels of the index, over distinct unsigned fingerprints in Gray order.

    A node's mask covers only the bits that are constant within it but not within its parent, so a
    root-to-leaf path counts each bit exactly once.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._levels = []
        and_bits = or_bits = fingerprints
        while not self._levels or len(and_bits) > 1:
            size = len(and_bits)
            child_and, child_or = (
                np.pad(level, (0, -size % PAGE_FANOUT), "edge").reshape(-1, PAGE_FANOUT)
                for level in (and_bits, or_bits)
            )
            and_bits, or_bits = np.bitwise_and.reduce(
                child_and, axis=1
            ), np.bitwise_or.reduce(child_or, axis=1)
            constant_bits = ~(child_and ^ child_or)
            masks = (
                constant_bits & (and_bits ^ or_bits)[:, None]
                if len(and_bits) > 1
                else constant_bits
            )
            self._levels.insert(0, (child_and, masks, size))

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, member) indices of all pairs within the radius, sorted by probe."""
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros_like(probe_idx)
        distances = np.zeros(len(probes), np.uint8)
        for bits, masks, size in self._levels:
            increments = np.bitwise_count(
                (probes[probe_idx, None] ^ bits[node_idx]) & masks[node_idx]
            )
            child_distances = distances[:, None] + increments
            in_radius = child_distances <= radius
            in_radius[
                node_idx == len(bits) - 1, size - (len(bits) - 1) * PAGE_FANOUT :
            ] = False
            parent, child = np.nonzero(in_radius)
            probe_idx = probe_idx[parent]
            node_idx = node_idx[parent] * PAGE_FANOUT + child
            distances = child_distances[parent, child]
        return probe_idx, node_idx


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _find_page_links(members: np.ndarray, probes: np.ndarray, radius: int) -> pa.Table:
    """Return at most one edge per probe, merging members that match the same probe locally."""
    page = IndexPage(members)
    roots = np.arange(len(members))
    matches = np.full(len(probes), -1)
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        probe_idx, member_idx = page.search(
            probes[start : start + PROBE_BATCH_SIZE], radius
        )
        matches[start + probe_idx] = member_idx
        _union_groups(roots, matches[start + probe_idx], member_idx)
    a = probes[matches >= 0]
    b = members[roots[matches[matches >= 0]]]
    return pa.table({"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)})


def _aggregate_bits(and_col: str, or_col: str) -> list[Column]:
    """Return bitwise AND and OR aggregates. A bit is constant in a group where the two agree."""
    return [F.bit_and(and_col).alias("ones"), F.bit_or(or_col).alias("anys")]


_BIT_PATTERN_EXPR = "struct(node, ones as bits, ~(ones ^ anys) as mask)"


@dataclass(frozen=True)
class GrayIndex:
    """Links the fingerprints that differ in at most `radius` bits.

    A page holds `page_rows` fingerprints regardless of skew, an upper node has `fanout` children,
    and one task searches a page for the probes from about `sources_at_once` other pages. None of
    the three changes the result. Work per fingerprint is O(log(n)^radius) for n fingerprints, so
    the index suits small radii.
    """

    radius: int = 2
    page_rows: int = 4096
    fanout: int = 16
    sources_at_once: int = 256

    def __post_init__(self):
        if (
            self.radius < 0
            or self.fanout < 2
            or min(self.page_rows, self.sources_at_once) < 1
        ):
            raise ValueError("radius must be at least 0, fanout 2 and the two sizes 1")

    def _pages(self, fingerprints: DataFrame) -> DataFrame:
        """Group fingerprints into pages (node, ones, anys, members), with members in Gray order."""
        ranked = fingerprints.select(
            "fingerprint", gray_rank(F.col("fingerprint")).alias("rank")
        )
        members = F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))[
            "fingerprint"
        ]
        return (
            with_row_numbers(ranked, ["rank"], "place")
            .groupBy(F.expr(f"place div {self.page_rows} as node"))
            .agg(
                *_aggregate_bits("fingerprint", "fingerprint"), members.alias("members")
            )
        )

    def pairs_in_reach(self, nodes: DataFrame, num_nodes: int) -> DataFrame:
        """Return the bit patterns (a, b) of a level's candidate node pairs, with `differences`.

        `nodes` has (node, ones, anys), numbered from 0 up to `num_nodes`. Only the children of
        candidate parent pairs are compared, and only on the bits not yet counted for the parents.
        """
        if num_nodes <= 1:
            return nodes.selectExpr(
                f"{_BIT_PATTERN_EXPR} as a",
                f"{_BIT_PATTERN_EXPR} as b",
                "0 as differences",
            )
        parents = materialise(
            nodes.groupBy(F.expr(f"node div {self.fanout} as parent"))
            .agg(
                *_aggregate_bits("ones", "anys"),
                F.collect_list(F.expr(_BIT_PATTERN_EXPR)).alias("children"),
            )
            .withColumnRenamed("parent", "node")
        )
        pairs = self.pairs_in_reach(parents, -(-num_nodes // self.fanout)).selectExpr(
            "a.node as above_a",
            "b.node as above_b",
            "a.mask & b.mask as counted",
            "differences",
        )
        for side in "ab":
            children = parents.selectExpr(
                f"node as above_{side}", f"children as {side}"
            )
            pairs = lookup(pairs, children, f"above_{side}", "inner")
        increment_expr = "bit_count((a.bits ^ b.bits) & a.mask & b.mask & ~counted)"
        return (
            pairs.withColumn("a", F.explode("a"))
            .withColumn("b", F.explode("b"))
            .selectExpr("a", "b", f"differences + {increment_expr} as differences")
            .filter(f"a.node <= b.node and differences <= {self.radius}")
        )

    def _visits(self, pairs: DataFrame) -> DataFrame:
        """Assign source pages to the pages they probe, as (source, node, bits, mask, _block).

        Every salted block also gets its own page as a source. In each pair, the page with fewer
        constant bits is the probe side, since the other's pattern is the more selective filter.
        """
        a_is_probe = "bit_count(a.mask) < bit_count(b.mask)"
        directed = pairs.filter("a.node != b.node").selectExpr(
            f"if({a_is_probe}, a, b).node as source",
            f"if({a_is_probe}, b, a) as target",
        )
        directed = directed.select("source", "target.*")
        salted = salt_skewed_keys(directed, "node", self.sources_at_once)
        all_pages = pairs.filter("a.node = b.node").selectExpr("a.*", "0L as _block")
        blocks = salted.drop("source").unionByName(all_pages).distinct()
        return salted.unionByName(blocks.withColumn("source", F.col("node")))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (a, b) with the same connected components as all pairs within the radius.

        `fingerprint` values must be distinct. Dense clusters produce star graphs, not all pairs.
        """
        radius = self.radius

        def search_block(block: pa.Table) -> pa.Table:
            members = block["probes"][block["is_own"].index(True).as_py()].values
            probes = block["probes"].combine_chunks().flatten()
            return _find_page_links(
                *(x.to_numpy().view(np.uint64) for x in (members, probes)), radius
            )

        pages, num_pages = materialise_counted(self._pages(fingerprints))
        assignments = materialise(
            self._visits(materialise(self.pairs_in_reach(pages, num_pages)))
        )
        candidates_expr = (
            f"filter(members, member -> bit_count((member ^ bits) & mask) <= {radius})"
        )
        probes = salted_inner_join(
            pages.selectExpr("node as source", "members"),
            assignments,
            "source",
            self.sources_at_once,
        ).selectExpr(
            "node", "_block", "source = node as is_own", f"{candidates_expr} as probes"
        )
        blocks = spread(probes, "node", "_block").groupBy("node", "_block")
        return blocks.applyInArrow(search_block, "a bigint, b bigint")
