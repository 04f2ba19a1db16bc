"""Graph algorithms implemented as iterative joins.

Each iteration is materialised to shared storage, so losing an executor costs at most one iteration.
Neighbours are aggregated rather than collected, so a high-degree node does not overload one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import anti_join, lookup
from tickerloom.scratch import materialise, materialise_counted

# Business networks are shallow, so a search that needs more iterations is traversing long chains.
SINGLE_HOP_ITERATIONS = 12


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "array(struct(a as node, b as neighbour), struct(b as node, a as neighbour))"
    )
    return edges.selectExpr(f"inline({both_directions})")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _min_hash_two_hop_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    """Return (node, component), where component is the lowest-hash node within two hops."""
    hashed_ends = [
        F.struct(F.xxhash64(end, F.lit(salt)), F.col(end).alias("id")) for end in "ab"
    ]
    one_hop_min = (
        edges.select(
            F.explode(F.array("a", "b")).alias("neighbour"),
            F.least(*hashed_ends).alias("first"),
        )
        .groupBy("neighbour")
        .agg(F.min("first").alias("first"))
    )
    two_hop_candidates = lookup(_symmetrise_edges(edges), one_hop_min, "neighbour")
    return two_hop_candidates.groupBy("node").agg(
        F.min("first")["id"].alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes of undirected edges (a, b), ignoring self-loops.

    The component id is an arbitrary member. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each iteration merges every node into a nearby one chosen by a newly salted hash. A star
    contracts in one iteration and a chain shrinks by a constant factor, so the number of iterations
    is logarithmic.
    """
    mappings = []
    edges, edge_count = materialise_counted(_deduplicate_edges(edges))
    while edge_count or not mappings:
        mapping = materialise(_min_hash_two_hop_neighbour(edges, salt=len(mappings)))
        mappings.append(mapping)
        for end in "ab":
            edges = lookup(edges.withColumnRenamed(end, "node"), mapping, "node")
            edges = edges.drop("node").withColumnRenamed("component", end)
        edges, edge_count = materialise_counted(_deduplicate_edges(edges))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup(earlier, later.toDF("component", "final"), "component")
        return joined.selectExpr("node", "coalesce(final, component) as component")

    return reduce(compose_mappings, reversed(mappings))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, depth) for (node, parent) input with one row per node.

    The root is the first id without a parent, which need not appear as a node. If the path enters
    a cycle, the root is the smallest id in that cycle and the depth is null.

    Uses pointer jumping: each iteration doubles the path segment from a node up to, but excluding,
    its `ahead` id. Two consecutive segments with the same smallest id indicate a cycle.
    """
    paths = parents.selectExpr(
        "node",
        "coalesce(parent, node) as ahead",
        "bigint(parent is not null) as depth",
        "node as smallest",
        "parent is not null as open",
    )
    paths, open_count = materialise_counted(paths, F.col("open"))
    resolved_paths = paths.filter("not open")
    while open_count:
        open_paths = paths.filter("open")
        segments = open_paths.union(resolved_paths).selectExpr(
            "node as ahead", "struct(*) as next"
        )
        is_cycle = F.expr("next.open and next.smallest = smallest")
        paths = lookup(open_paths, segments, "ahead").select(
            "node",
            F.coalesce(
                F.when(is_cycle, F.col("smallest")), "next.ahead", "ahead"
            ).alias("ahead"),
            F.when(F.isnull("next"), F.col("depth"))
            .when(~is_cycle, F.expr("depth + next.depth"))
            .alias("depth"),
            F.least("smallest", "next.smallest").alias("smallest"),
            (F.col("next.open") & ~is_cycle).eqNullSafe(True).alias("open"),
        )
        paths, open_count = materialise_counted(paths, F.col("open"))
        resolved_paths = resolved_paths.union(paths.filter("not open"))
    return resolved_paths.selectExpr("node", "ahead as root", "depth")


def _build_chain_shortcuts(
    directed_edges: DataFrame, stop_nodes: DataFrame
) -> DataFrame:
    """Build edges with a `length` from each end of a chain of degree-2 nodes to all its nodes."""
    neighbour_aggs = [F.min("neighbour").alias("a"), F.max("neighbour").alias("b")]
    chain_nodes = (
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("links"), *neighbour_aggs)
        .filter("links = 2")
    )
    chain_nodes = anti_join(chain_nodes, stop_nodes, "node").withColumnRenamed(
        "node", "neighbour"
    )
    next_edges = lookup(directed_edges, chain_nodes, "neighbour").selectExpr(
        "array(node, neighbour) as node",
        "if(links = 2, array(neighbour, if(a = node, b, a)), null) as parent",
    )
    chain_ends = find_roots(next_edges).filter("depth is not null")
    return chain_ends.selectExpr(
        "root[1] as node", "node[0] as neighbour", "depth + 1 as length"
    )


def _relax(shortcuts: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Bellman-Ford from the frontier until no node's (hops, source) improves."""
    best = frontier.withColumn("improved", F.lit(True))
    improved_count = 1
    while improved_count:
        candidates = lookup(
            shortcuts, best.filter("improved"), "node", "inner"
        ).selectExpr(
            "neighbour as node", "hops + length as hops", "source", "true as improved"
        )
        relaxed = (
            candidates.union(best.withColumn("improved", F.lit(False)))
            .groupBy("node")
            .agg(F.min(F.struct("hops", "source", "improved")).alias("best"))
        )
        best, improved_count = materialise_counted(
            relaxed.select("node", "best.*"), F.col("improved")
        )
    return best.drop("improved")


def find_nearest_source(
    edges: DataFrame,
    sources: DataFrame,
    max_bfs_iterations: int = SINGLE_HOP_ITERATIONS,
) -> DataFrame:
    """Return (node, hops, source) for nodes reachable from `sources` over undirected edges (a, b).

    `sources` has a `node` column, and ties go to the smallest source id. Runs a multi-source
    breadth-first search (BFS), one hop per iteration. If it has not finished after
    `max_bfs_iterations`, the remaining long chains are compressed by pointer jumping and then
    traversed in one iteration each.
    """
    directed_edges = _symmetrise_edges(materialise(_deduplicate_edges(edges)))
    frontier, frontier_size = materialise_counted(
        sources.selectExpr("node", "0 as hops", "node as source")
    )
    layers = [frontier]
    while frontier_size and len(layers) <= max_bfs_iterations:
        # An already visited neighbour of the frontier can only be in the last two layers.
        candidates = lookup(directed_edges, frontier, "node", "inner")
        candidates = candidates.selectExpr(
            "neighbour as node", "hops + 1 as hops", "source"
        )
        reached = (
            reduce(DataFrame.union, [*layers[-2:], candidates])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
        )
        frontier, frontier_size = materialise_counted(
            reached.filter(F.col("hops") == len(layers))
        )
        layers.append(frontier)
    visited = reduce(DataFrame.union, layers)
    if not frontier_size:
        return visited
    relaxed = _relax(
        materialise(_build_chain_shortcuts(directed_edges, frontier)), frontier
    )
    return visited.union(anti_join(relaxed, visited, "node"))
