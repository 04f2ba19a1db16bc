"""A Merkle manifest of a dataset, with an inclusion proof for every row, using Spark built-ins.

Each source has a tree over its rows, and a top-level tree covers the sources' subroots. A tree is
split into aligned blocks of leaves, and each block hashes its own subtree. Then the blocks run a
butterfly exchange: in round r, those whose numbers differ only in digit r swap their current roots,
and each computes the common ancestor's digest. After the last round every block holds the root and
all the siblings on its path to it, so no top-down pass is needed.

Digests are lower-case hexadecimal SHA-256, and a node is the digest of its children's concatenated
digests. A proof lists, from the leaf up, the concatenated siblings `before` and `after` the path.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.operators.joins import anti_join, lookup
from tickerloom.operators.ordering import with_row_numbers
from tickerloom.scratch import materialise
from tickerloom.sinks.output import Output

DIGEST_CHARS = 64
PROOF_SCHEMA = "array<struct<before string, after string>>"
_BLOCK_KEYS = ["tree", "block"]


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof, or null if the leaf is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _build_proof_step(
    digests: Column | str, index: Column, is_needed: Column
) -> Column:
    """Return a one-step proof for node `index` of concatenated `digests`; empty if not needed."""
    before = F.left(digests, (index * DIGEST_CHARS).cast("int"))
    after = F.substr(digests, ((index + 1) * DIGEST_CHARS + 1).cast("int"))
    steps = F.array(F.struct(before.alias("before"), after.alias("after")))
    return F.when(is_needed, steps).otherwise(F.array().cast(PROOF_SCHEMA))


@dataclass(frozen=True)
class MerkleLayout:
    """The columns that a manifest hashes, and the shape of its trees.

    A leaf covers `fields`. The rows of each `source` are sorted by `key`, and every `fanout`
    consecutive nodes get a parent until one node remains. A block is a subtree of `block_levels`
    levels; this bounds how much one task collects and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    source: str = "source"
    fanout: int = 16
    block_levels: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError("fanout must be at least 2 and block_levels at least 1")

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Hash rows to (key, source, leaf), encoding a field as `<bytes>:<text>`, or `-` if null."""

        def encode_field(name: str) -> Column:
            value = F.col(name).cast("string")
            return F.coalesce(
                F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
            )

        return docs.select(
            F.col(self.key).alias("key"),
            F.col(self.source).cast("string").alias("source"),
            _digest(*map(encode_field, self.fields)).alias("leaf"),
        )

    def grow(
        self, leaves: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Build one tree per `tree` over rows with a `leaf`. `order_by` must give a unique order.

        Returns the rows with their `block` and `place`, and the blocks as (tree, block, size, root,
        proof), where `size` is the tree's leaf count and `proof` leads from the block to the root.
        """
        numbered = with_row_numbers(leaves, ["tree", *order_by], "place")
        aggregates = [F.min("place").alias("first"), F.count("*").alias("size")]
        tree_stats = materialise(numbered.groupBy("tree").agg(*aggregates))
        indexed_leaves = (
            lookup(numbered, tree_stats, "tree", "inner")
            .withColumn("place", F.col("place") - F.col("first"))
            .withColumn("block", F.expr(f"place div {self.fanout**self.block_levels}"))
        )
        grouped = self._gather(indexed_leaves.select(*_BLOCK_KEYS, "place", "leaf"))
        subtrees = self._subtree(lookup(grouped, tree_stats, "tree", "inner"))
        blocks = subtrees.select(
            *_BLOCK_KEYS, "size", F.col("node.digest").alias("root")
        )
        max_tree_size = tree_stats.agg(F.max("size")).first()[0] or 0
        return indexed_leaves.drop("first", "size"), materialise(
            self._exchange(blocks, max_tree_size)
        )

    def _gather(self, indexed_leaves: DataFrame) -> DataFrame:
        row = F.struct(
            *[name for name in indexed_leaves.columns if name not in _BLOCK_KEYS]
        ).alias("row")
        sorted_rows = F.sort_array(F.collect_list(F.struct("place", row)))
        leaf_nodes = F.transform(
            sorted_rows["row"],
            lambda row: F.struct(row["leaf"].alias("digest"), row.alias("row")),
        )
        return indexed_leaves.groupBy(_BLOCK_KEYS).agg(leaf_nodes.alias("nodes"))

    def _has_several(self, level: int) -> Column:
        """Check whether a tree has more than one node at a level, counted from the leaves."""
        return F.col("size") > self.fanout**level

    def _parents(self, level: int) -> Column:
        def build_parent(children: Column) -> Column:
            digest = F.when(self._has_several(level), _digest(children["digest"]))
            digest = digest.otherwise(children[0]["digest"])
            return F.struct(digest.alias("digest"), children.alias("children"))

        starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(self.fanout))
        return F.transform(
            starts,
            lambda start: evaluate_once(
                F.slice("nodes", start, self.fanout), build_parent
            ),
        )

    def _subtree(self, blocks: DataFrame) -> DataFrame:
        """Replace each block's `nodes` with their subtree's root `node`, with children nested."""
        for level in range(self.block_levels):
            blocks = blocks.withColumn("nodes", self._parents(level))
        return blocks.withColumn("node", F.explode("nodes")).drop("nodes")

    def _exchange(self, blocks: DataFrame, max_tree_size: int) -> DataFrame:
        """Run the butterfly exchange: one shuffle per round, in groups of at most `fanout` blocks.

        A tree's last subtree may be too small to have a partner for every block. It is padded with
        empty relay blocks, at most one per real block, which forward the digests they receive.
        """
        fanout = self.fanout
        leaves_per_block = self.fanout**self.block_levels
        strides = []
        while leaves_per_block * fanout ** len(strides) < max_tree_size:
            strides.append(fanout ** len(strides))

        block = F.col("block")
        num_blocks = F.expr(f"(size - 1) div {leaves_per_block} + 1")
        max_stride = F.coalesce(
            *[F.when(num_blocks > s, s) for s in reversed(strides)], F.lit(1)
        )
        relay_block = F.when(
            block < F.pmod(-num_blocks, max_stride), block + num_blocks
        )
        padded = blocks.withColumn(
            "block", F.explode(F.array_compact(F.array(block, relay_block)))
        )
        padded = padded.withColumns(
            {
                "root": F.when(block < num_blocks, F.col("root")),
                "proof": F.array().cast(PROOF_SCHEMA),
            }
        )
        for stride in strides:
            digit = F.expr(f"(block div {stride}) % {fanout}")
            is_active = num_blocks > stride
            window = Window.partitionBy("tree", block - digit * stride)
            sibling_roots = F.sort_array(
                F.collect_list(F.struct("block", "root")).over(window)
            )["root"]
            padded = padded.withColumn(
                "run", F.concat_ws("", sibling_roots)
            ).withColumns(
                {
                    "root": F.when(~is_active, F.col("root")).when(
                        F.col("run") != "", _digest("run")
                    ),
                    "proof": F.concat(
                        "proof",
                        _build_proof_step(
                            "run", digit, is_active & (block < num_blocks)
                        ),
                    ),
                }
            )
            padded = padded.drop("run")
        return padded.filter(block < num_blocks)

    def prove(self, indexed_leaves: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join each leaf row to its block's columns and prepend the in-block steps to its `proof`.

        Proofs are many times larger than leaves, so they are expanded after the last shuffle.
        """
        nodes = self._subtree(self._gather(indexed_leaves).join(blocks, _BLOCK_KEYS))
        block_cols = [name for name in blocks.columns if name not in _BLOCK_KEYS]
        for level in reversed(range(self.block_levels)):
            step = _build_proof_step("run", F.col("at"), self._has_several(level))
            nodes = (
                nodes.withColumn("run", F.concat_ws("", "node.children.digest"))
                .select(
                    *block_cols,
                    "run",
                    F.posexplode("node.children").alias("at", "node"),
                )
                .withColumn("proof", F.concat(step, "proof"))
            )
        return nodes.select("node.row.*", *block_cols).drop("size", "place")


@dataclass(frozen=True)
class Manifest:
    """A dataset's leaves, and the proof from each block of leaves to the dataset's root."""

    layout: MerkleLayout
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> "Manifest":
        """Build a manifest by hashing every row in full, in one scan. Only digests are shuffled.

        Sources are sorted bytewise and keys by value, with nulls first; null differs from the empty
        string. Ties on the key are broken by leaf, and each duplicate row gets a leaf. Columns that
        the layout does not name are ignored. An empty table has no leaves and no root.
        """
        tree_id = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
        # `copy` is a unique tiebreaker, so even duplicate rows can be sorted across several tasks.
        sort_keys = {"tree": tree_id, "copy": F.monotonically_increasing_id()}
        hashed = materialise(layout.leaves(docs).withColumns(sort_keys))
        leaves, blocks = layout.grow(hashed, ["key", "leaf", "copy"])

        subroots = blocks.filter("block = 0").selectExpr(
            "tree as own", "'' as tree", "root as leaf"
        )
        subroot_proofs = layout.prove(*layout.grow(subroots, ["own"]))
        subroot_proofs = materialise(
            subroot_proofs.selectExpr("own as tree", "root", "proof as crown")
        )
        blocks = lookup(
            blocks.withColumnRenamed("root", "subroot"), subroot_proofs, "tree", "inner"
        )
        blocks = blocks.withColumn("proof", F.concat("proof", "crown")).drop("crown")
        return cls(layout, leaves.drop("copy"), blocks)

    def root(self) -> str | None:
        """Return the dataset's root digest, which also depends on the number of duplicate rows."""
        block = self.blocks.select("root").first()
        return block and block.root

    def publish(self, path: str) -> None:
        """Atomically write the manifest as the next release under `path`."""
        with Output(self.leaves.sparkSession, path).publish() as release:
            release.write("leaves", self.leaves)
            release.write("blocks", self.blocks)
            release.facts.update(root=self.root(), layout=asdict(self.layout))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        release = Output(spark, path).current()
        layout = MerkleLayout(**release.facts["layout"])
        return cls(layout, release.read("leaves"), release.read("blocks"))

    def proofs(self) -> DataFrame:
        """Return each row's key, source, leaf, subroot, root, and `proof` from leaf to root."""
        return self.layout.prove(self.leaves, self.blocks)

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return (key, source, leaf) for the rows of `docs` that were added or changed."""
        return anti_join(self.layout.leaves(docs), self.leaves, "leaf")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `proofs` with a `folded_root` recomputed from `docs` and a `verified` flag.

        A manifest row is matched to an identical row of `docs`, or else to the changed row with its
        key (null-safe, taking the smallest leaf). If neither exists, `folded_root` is null and it
        is not verified. One row verifies all its duplicates; compare roots to check their count.
        """
        actual = materialise(
            self.layout.leaves(docs).select(F.struct("key").alias("id"), "leaf")
        )
        distinct_leaves = (
            actual.select("leaf").distinct().withColumn("intact", F.lit(True))
        )
        changed = anti_join(actual, self.leaves, "leaf").groupBy("id")
        actual_leaf = F.when(F.col("intact"), F.col("leaf")).otherwise(F.col("changed"))
        matched = (
            lookup(self.leaves, distinct_leaves, "leaf")
            .withColumn("id", F.struct("key"))
            .transform(lookup, changed.agg(F.min("leaf").alias("changed")), "id")
            .select(*self.leaves.columns, actual_leaf.alias("presented"))
        )
        return (
            self.layout.prove(matched, self.blocks)
            .withColumn("folded_root", compute_root_from_proof("presented", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("presented")
        )
