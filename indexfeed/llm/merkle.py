"""Merkle manifest for a corpus: a root digest, a subroot per source, and an inclusion proof per document.

Each row is a leaf. Within a source, leaves are sorted by ``doc_id`` and hashed level by level in groups of ``arity``
consecutive nodes (the last group may be smaller) until one node remains: the source's *subroot*. The subroots, sorted
by source, are combined into the *root* the same way. A parent is the SHA-256 of its children's concatenated hex digests.

A hex digest fills exactly one SHA-256 block, so each parent caches the hash state before every child slot. To *fold* a
replacement digest into a slot, it resumes from that state and hashes only the replacement and its right siblings.

A source is never collected in one place. Each task builds the subtree for one block of consecutive nodes, and the block
roots become the nodes of the next tier. Proofs are then propagated top-down, one per block.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.llm.arrays import list_array
from indexfeed.llm.frames import left_join_lookup, add_row_index
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import Folder, Journal, materialize, scratch_scope

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level from a node up to the root, holding the concatenated digests of its left and right siblings.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


class ParentNode:
    """An internal node that caches the hash state before each child slot."""

    def __init__(self, children: Sequence[bytes]) -> None:
        state, self._states = sha256(), []
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.left = [b"".join(children[:slot]) for slot in range(len(children))]
        self.right = [b"".join(children[slot + 1 :]) for slot in range(len(children))]

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest recomputed with ``replacement`` as the child in ``slot``."""
        state = self._states[slot].copy()
        state.update(replacement + self.right[slot])
        return state.hexdigest().encode()


@dataclass(frozen=True)
class TreeShape:
    """The number of children per parent and of levels built per task. Only ``arity`` affects the digests."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a parent needs room for two children, and a block for one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_levels

    def height(self, width: int) -> int:
        """Return the number of parent levels in a tree over ``width`` nodes."""
        return 0 if width <= 1 else 1 + self.height(-(-width // self.arity))


@dataclass(frozen=True)
class Manifest:
    """The result of :func:`build_manifest`. Contains no document text.

    Attributes:
        root: The digest of the whole corpus, or None if the corpus is empty.
        leaves: Each row's ``doc_id``, ``source`` and ``digest``, and its index (``place``) in a ``tree`` of
            ``width`` leaves.
        blocks: The ``proof`` of the root of each leaf ``block`` in each ``tree``.
    """

    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        Use :func:`compute_root_from_proof` to check an individual proof.
        """
        return self._proven(self.leaves).drop("folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` plus ``folded_root``, the root recomputed from each current row, and ``verified``.

        Each document is hashed with its original siblings, so a modified document does not invalidate the others. A
        leaf is matched to an identical row, falling back to the modified row with the same ``doc_id`` and the smallest
        digest. If neither exists, the document is missing: ``folded_root`` is null and ``verified`` is false.
        """
        current_digests = materialize(
            docs.select("doc_id", leaf_digest(self.fields).alias("digest"))
        )
        changed = (
            self._unlisted(current_digests)
            .groupBy(F.struct("doc_id").alias("key"))
            .agg(F.min("digest").alias("changed"))
        )
        distinct_digests = current_digests.select(
            "digest", F.col("digest").alias("equal")
        ).distinct()
        matched = left_join_lookup(
            lookup_join(self.leaves, distinct_digests, ["digest"], "left"),
            F.struct("doc_id"),
            changed,
        )
        recomputed = self._proven(
            matched.select(
                *self.leaves.columns,
                F.coalesce("equal", "changed").alias("replacement"),
            )
        )
        return recomputed.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``digest`` of added or modified rows, which match no leaf in the manifest."""
        return self._unlisted(
            docs.select("doc_id", leaf_digest(self.fields).alias("digest"))
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write cannot be read."""
        folder = Folder(self.leaves.sparkSession, path)
        self.leaves.write.parquet((folder / "leaves").uri)
        self.blocks.write.parquet((folder / "blocks").uri)
        Journal(folder / "root").append(
            {
                "root": self.root,
                "fields": list(self.fields),
                "shape": asdict(self.shape),
            }
        )

    def _unlisted(self, digests: DataFrame) -> DataFrame:
        known_digests = self.leaves.select("digest").distinct()
        return lookup_join(digests, known_digests, ["digest"], "left_anti").select(
            "doc_id", "digest"
        )

    def _proven(self, leaves: DataFrame) -> DataFrame:
        root = F.lit(self.root).cast("string").alias("root")
        leaf_proofs = _with_proofs(leaves, self.blocks, self.shape)
        return leaf_proofs.select(
            "doc_id",
            "source",
            F.col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            "folded_root",
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, shape: TreeShape = TreeShape()
) -> Manifest:
    """Hash the ``fields`` of every row and build the Merkle tree. Document text is read once and never shuffled.

    Sources are sorted by their UTF-8 bytes, nulls first. Null and the empty string hash differently, and text length
    is limited only by the maximum row size. Within a source, null ``doc_id`` values sort first and ties are broken by
    digest. Duplicate rows each get their own leaf. Other columns are not read. Empty input produces a manifest with no
    leaves and no root.
    """
    with scratch_scope() as scope:
        hashed_docs = materialize(
            docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
        )
        leaves = scope.keep(_assign_leaves_to_trees(hashed_docs, shape))
        source_tiers = _build_upper_tiers(leaves, shape)
        subroots = (
            reduce(DataFrame.union, source_tiers)
            .filter("width = 1")
            .selectExpr("tree AS below", "digest")
        )
        subroots, num_sources = add_row_index(subroots, [F.col("below")], "place")
        subroots = subroots.withColumns(
            {"tree": F.lit(0).cast("long"), "width": F.lit(num_sources).cast("long")}
        )
        corpus_tiers = _build_upper_tiers(subroots, shape)

        root_proof = corpus_tiers[-1].select(
            "tree", F.array().cast(_PROOF_SCHEMA).alias("proof")
        )
        subroot_proofs = _with_proofs(
            subroots, _propagate_proofs(corpus_tiers, root_proof, shape), shape
        ).selectExpr("below AS tree", "proof")
        blocks = scope.keep(
            _propagate_proofs(source_tiers, materialize(subroot_proofs), shape)
        )
        return Manifest(
            corpus_tiers[-1].first().digest if num_sources else None,
            leaves,
            blocks,
            tuple(fields),
            shape,
        )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`."""
    folder = Folder(spark, path)
    if (metadata := Journal(folder / "root").latest()) is None:
        raise FileNotFoundError(f"there is no complete manifest at {path}")
    leaves, blocks = (
        spark.read.parquet((folder / name).uri) for name in ("leaves", "blocks")
    )
    return Manifest(
        metadata["root"],
        leaves,
        blocks,
        tuple(metadata["fields"]),
        TreeShape(**metadata["shape"]),
    )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: str, proof: Sequence[tuple[str, str]]) -> str:
    """Compute the root from a leaf and its proof, so a single document can be verified without the manifest."""
    for left, right in proof:
        leaf = sha256(f"{left}{leaf}{right}".encode()).hexdigest()
    return leaf


def _assign_leaves_to_trees(hashed_docs: DataFrame, shape: TreeShape) -> DataFrame:
    """Index all leaves with one range-partitioned sort. A source's ``tree`` ID is the index of its first leaf.

    The join key includes an index bucket (``stretch``), so a large source does not become a hot key.
    """
    indexed, _ = add_row_index(
        hashed_docs,
        [F.col(name) for name in ("source", "doc_id", "digest")],
        "position",
    )
    indexed = indexed.withColumns(
        {
            "key": F.struct("source"),
            "stretch": F.expr(f"position div {shape.block_nodes}"),
        }
    )
    trees = indexed.groupBy("key").agg(
        F.min("position").alias("tree"), F.count("*").alias("width")
    )
    buckets = lookup_join(indexed.select("key", "stretch").distinct(), trees, ["key"])
    assigned = indexed.join(buckets, ["key", "stretch"])
    return assigned.select(
        *hashed_docs.columns,
        "tree",
        "width",
        (F.col("position") - F.col("tree")).alias("place"),
    )


def _with_block(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {shape.block_nodes}"))


def _build_upper_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build successive tiers of block roots, bottom-up. A node whose ``width`` is 1 is the root of its tree."""

    def compute_block_root(key: tuple, block: pa.Table) -> pa.Table:
        width = block["width"][0].as_py()
        digests = _digests_to_list(block.sort_by("place")["digest"])
        levels = _levels(digests, width, shape)
        digest = levels[-1][0].digest if levels else digests[0]
        position = {
            "tree": [key[0].as_py()],
            "width": [-(-width // shape.block_nodes)],
            "place": [key[1].as_py()],
        }
        return pa.table({**position, "digest": [digest.decode()]})

    tiers: list[DataFrame] = []
    while not tiers or not nodes.isEmpty():
        blocks = _with_block(
            nodes.select("tree", "width", "place", "digest"), shape
        ).groupBy("tree", "block")
        tiers.append(
            materialize(
                blocks.applyInArrow(
                    compute_block_root,
                    "tree long, width long, place long, digest string",
                )
            )
        )
        nodes = tiers[-1].filter("width > 1")
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], root_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the ``proof`` for each ``block`` below the lowest tier, given the proof for the root of each ``tree``."""
    block_proofs = None
    for tier in reversed(tiers):
        tier_proofs = (
            tier.filter("width = 1")
            .join(root_proofs, "tree")
            .selectExpr("tree", "place AS block", "proof")
        )
        if block_proofs:
            tier_proofs = tier_proofs.union(
                _with_proofs(tier.filter("width > 1"), block_proofs, shape).select(
                    "tree", "place", "proof"
                )
            )
        block_proofs = materialize(tier_proofs)
    return block_proofs


def _with_proofs(
    nodes: DataFrame, block_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add each node's ``proof``, its tree's ``subroot``, and the ``folded_root`` computed from its ``replacement``."""

    def build_proofs(block: pa.Table, block_proof: pa.Table) -> pa.Table:
        return _build_block_proofs(
            block.sort_by("place"), block_proof["proof"][0].as_py(), shape
        )

    nodes = _with_block(nodes, shape)
    schema = f"{', '.join(map(' '.join, nodes.dtypes))}, proof {_PROOF_SCHEMA}, subroot string, folded_root string"
    return (
        nodes.groupBy("tree", "block")
        .cogroup(block_proofs.groupBy("tree", "block"))
        .applyInArrow(build_proofs, schema)
    )


def _build_block_proofs(
    block: pa.Table, block_root_proof: list[dict], shape: TreeShape
) -> pa.Table:
    width = block["width"][0].as_py()
    digests = _digests_to_list(block["digest"])
    levels = _levels(digests, width, shape)
    # A step is a (parent, slot) pair. A node's path holds one step index per level.
    steps: list[tuple[ParentNode, int]] = []
    paths = np.zeros((len(digests), len(levels) + len(block_root_proof)), np.int64)
    for height, level in enumerate(levels):
        paths[:, height] = len(steps) + np.arange(len(digests)) // shape.arity**height
        steps += [
            (parent, slot) for parent in level for slot in range(len(parent.left))
        ]
    path_digests = [digests[0], *(level[0].digest for level in levels)]
    for height, siblings in enumerate(block_root_proof, len(levels)):
        parent = ParentNode(
            [siblings["left"].encode(), path_digests[-1], siblings["right"].encode()]
        )
        paths[:, height] = len(steps)
        steps.append((parent, 1))
        path_digests.append(parent.digest)

    def recompute_root(digest: bytes, path: list[int]) -> bytes:
        for parent, slot in map(steps.__getitem__, path):
            digest = parent.fold(slot, digest)
        return digest

    replacements = (
        _digests_to_list(block["replacement"])
        if "replacement" in block.column_names
        else [None] * len(digests)
    )
    roots = [
        digest and recompute_root(digest, path)
        for digest, path in zip(replacements, paths.tolist(), strict=True)
    ]
    siblings_type = pa.struct({"left": pa.string(), "right": pa.string()})
    siblings = pa.array(
        [(parent.left[slot], parent.right[slot]) for parent, slot in steps],
        siblings_type,
    )
    return (
        block.append_column(
            "proof",
            list_array(
                np.full(len(paths), paths.shape[1]), siblings.take(paths.ravel())
            ),
        )
        .append_column(
            "subroot",
            pa.repeat(path_digests[shape.height(width)].decode(), len(digests)),
        )
        .append_column("folded_root", pa.array(roots, pa.string()))
    )


def _levels(
    digests: list[bytes], width: int, shape: TreeShape
) -> list[list[ParentNode]]:
    """Build the parent levels for one block of a tree over ``width`` nodes.

    A partial last block is built to the same height as the others.
    """
    levels = []
    for _ in range(min(shape.height(width), shape.block_levels)):
        levels.append(
            [
                ParentNode(digests[start : start + shape.arity])
                for start in range(0, len(digests), shape.arity)
            ]
        )
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _digests_to_list(column: pa.ChunkedArray) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()
