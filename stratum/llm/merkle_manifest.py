"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every source has a tree of its own, and the roots of these trees form one more
tree.  Trees are cut into aligned subtrees of three levels.  A subtree is stored
as one array in van Emde Boas order: it is split at half height, the upper part
comes first and the lower parts follow, each laid out the same way.  The place of
any node follows from arithmetic, for building as for reading siblings.  The
roots of the subtrees are the leaves of the next ones.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.ranking import global_positions

from .staging import staged

ARITY = 16
BLOCK_LEVELS = 3
BLOCK_LEAVES = ARITY ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; a null field is ``-``."""
    def encoded(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(encoded, FIELDS)), 256)


def nodes_in(levels: int) -> int:
    """Number of nodes of a full tree with so many levels of nodes."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Place in the array of the nodes ``index`` at ``depth`` (0 for the root) of a tree with ``levels``."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return place(upper, depth, index)
    width = ARITY ** (depth - upper)
    return nodes_in(upper) + index // width * nodes_in(levels - upper) + place(levels - upper, depth - upper, index % width)


def build(leaves: list[str], height: int) -> bytes:
    """The subtree over up to 16**height leaves, as an array of digests; missing nodes are zero bytes."""
    nodes = np.zeros((nodes_in(height + 1), DIGEST), dtype=np.uint8)
    level = np.frombuffer("".join(leaves).encode(), dtype=np.uint8).reshape(-1, DIGEST)
    nodes[place(height + 1, height, np.arange(len(level)))] = level
    for depth in range(height, 0, -1):
        children = place(height + 1, depth, np.arange(len(level)))
        digests = [hashlib.sha256(nodes[children[i:i + ARITY]].tobytes()).hexdigest() for i in range(0, len(level), ARITY)]
        level = np.frombuffer("".join(digests).encode(), dtype=np.uint8).reshape(-1, DIGEST)
        nodes[place(height + 1, depth - 1, np.arange(len(level)))] = level
    return nodes.tobytes()


def siblings(nodes: bytes, height: int, leaves: int) -> list[tuple[list[str], list[str]]]:
    """Per level from the leaves up and per leaf: the digests before and after its own in its run of 16."""
    array = np.frombuffer(nodes, dtype=np.uint8).reshape(-1, DIGEST)
    found, index, count = [], np.arange(leaves), leaves
    for depth in range(height, 0, -1):
        level = array[place(height + 1, depth, np.arange(count))].tobytes().decode()
        before = [level[j // ARITY * ARITY * DIGEST:j * DIGEST] for j in range(count)]
        after = [level[(j + 1) * DIGEST:(j // ARITY + 1) * ARITY * DIGEST] for j in range(count)]
        found.append(([before[j] for j in index], [after[j] for j in index]))
        index, count = index // ARITY, -(-count // ARITY)
    return found


def subtrees(nodes: DataFrame) -> DataFrame:
    """One row per aligned subtree of the given leaves: tree, block, root, its array of nodes and its members.

    ``nodes`` has tree, position (from 0), digest, height (levels above it in its tree) and member.
    """
    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        height = min(BLOCK_LEVELS, table["height"][0].as_py())
        array = build(table["digest"].to_pylist(), height)
        members = table["member"].combine_chunks()
        return pa.table({
            "tree": table["tree"][:1], "block": pa.array([table["position"][0].as_py() // BLOCK_LEAVES]),
            "height": pa.array([height], pa.int32()), "left": pa.array([table["height"][0].as_py() - height], pa.int32()),
            "root": pa.array([array[:DIGEST].decode()]), "nodes": pa.array([array], pa.binary()),
            "members": pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)})

    member = nodes.schema["member"].dataType.simpleString()
    return staged(nodes.withColumn("block", F.floor(F.col("position") / BLOCK_LEAVES)).groupBy("tree", "block").applyInArrow(
        built, f"tree long, block long, height int, left int, root string, nodes binary, members array<{member}>"), "subtrees")


def grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All layers of subtrees, from the leaves to one root per tree, the highest of them ``height`` levels high."""
    layers = [subtrees(nodes)]
    for _ in range(BLOCK_LEVELS, height, BLOCK_LEVELS):
        below = layers[-1]
        layers.append(subtrees(below.select("tree", F.col("block").alias("position"), F.col("root").alias("digest"),
                                            F.col("left").alias("height"), F.col("block").alias("member"))))
    return layers


def with_paths(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """member, digest, tree, top and path of every leaf.

    ``roots`` has tree, top (any text to hand down, here the tree's root) and the path above the tree.
    """
    def read(table: pa.Table) -> pa.Table:
        row = table.select(["tree", "top", "height", "nodes"]).to_pylist()[0]
        members = table["members"].combine_chunks().flatten()
        count = len(members)
        above = table["path"].combine_chunks().flatten()
        levels = siblings(row["nodes"], row["height"], count)
        digests = np.frombuffer(row["nodes"], dtype=np.uint8).reshape(-1, DIGEST)[place(row["height"] + 1, row["height"], np.arange(count))]
        steps = len(levels) + len(above)
        path = []
        for side, name in enumerate(("before", "after")):
            higher = above.field(name).to_pylist()
            columns = [level[side] for level in levels] + [[text] * count for text in higher]
            path.append(pa.array([text for leaf in zip(*columns) for text in leaf], pa.string()))
        path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * steps), pa.StructArray.from_arrays(path, ["before", "after"]))
        text = digests.tobytes().decode()
        return pa.table({"member": members, "digest": pa.array([text[i:i + DIGEST] for i in range(0, len(text), DIGEST)]),
                         "tree": pa.array([row["tree"]] * count), "top": pa.array([row["top"]] * count, pa.string()), "path": path})

    above = roots.withColumn("block", F.lit(0).cast("long"))
    for layer in reversed(layers):
        member = layer.schema["members"].dataType.elementType.simpleString()
        rows = layer.join(above, ["tree", "block"]).groupBy("tree", "block").applyInArrow(
            read, f"member {member}, digest string, tree long, top string, path {PATH}")
        if layer is not layers[0]:
            above = staged(rows.select("tree", F.col("member").alias("block"), "top", "path"), "paths")
    return rows


@dataclass
class Manifest:
    """``root``, the digest of the whole dataset, and ``proofs``: one row per document with doc_id,
    leaf, subroot (the root of its source), received, and path.

    The path lists the siblings before and after the document's own branch, level
    by level from the leaf to the root.
    """
    root: str | None
    proofs: DataFrame


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def build_manifest(documents: DataFrame, received: Column | None = None) -> Manifest:
    """Build the trees over all documents.

    Leaves are in the order of doc_id, null first; rows with equal ids are ordered
    by their digests, so that the root doesn't depend on how rows are stored.  A null
    source is a source.  ``received`` is a leaf digest of each row as someone else
    holds it, and is handed through.  Other columns are ignored.  Without documents the root is None.
    """
    leaves = documents.select("source", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"),
                              (F.lit(None).cast("string") if received is None else received).alias("received"))
    leaves = global_positions(staged(leaves, "leaves"), [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("digest"), F.asc("received")])
    sources = leaves.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("leaves"))
    sources = staged(global_positions(sources, [F.asc("first")], position="tree"), "sources")
    most, count = sources.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.count("*")).first()

    def height(leaves: Column) -> Column:
        """A level of runs per hexadecimal digit of the last position."""
        return F.when(leaves > 1, F.length(F.hex(leaves - 1))).otherwise(0)

    numbered = sources.select(F.col("source").alias("its_source"), "tree", "first", height(F.col("leaves")).alias("height"))
    nodes = leaves.join(numbered, F.col("source").eqNullSafe(F.col("its_source"))).select(
        "tree", (F.col("position") - F.col("first")).alias("position"), "digest", "height", F.struct("doc_id", "received").alias("member"))
    layers = grown(nodes, len(f"{max(most - 1, 0):x}"))
    top = grown(layers[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.col("root").alias("digest"),
                                  height(F.lit(count)).alias("height"), F.struct("tree", "root").alias("member")), len(f"{max(count - 1, 0):x}"))
    root = top[-1].select("root").first()
    start = top[-1].select("tree", F.lit("").alias("top"), F.lit([]).cast(PATH).alias("path"))
    roots = staged(with_paths(top, start).select("member.tree", F.col("member.root").alias("top"), "path"), "source-paths")
    proofs = with_paths(layers, roots).select("member.doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "member.received", "path")
    return Manifest(root[0] if root else None, proofs)


def checked_copies(documents: DataFrame, **received: Column) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``received`` names the fields that may have changed on the way, as columns of
    ``documents``.  Returns doc_id, leaf, subroot and root of the originals,
    proof_sha256 (of all siblings on the way up), folded_root (what the received copy leads to)
    and verified (whether that is the root), one row per document.
    """
    manifest = build_manifest(documents, leaf_digest(**received))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level.before, level.after)), "")
    return (manifest.proofs.select("doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
                                   folded("received", "path").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
