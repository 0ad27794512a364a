"""A dataset manifest as a Merkle tree: one digest for all rows, and a short proof for each row.

Every group of rows (a source, say) is a tree of its own, and the groups' roots are the leaves of the tree above
them. Nodes stand in order and are hashed in runs of three until one is left. A row's proof lists the other digests
of its run on every level, so whoever holds a row, its proof and the root can tell whether the row was changed.

A node's place on each level is a base-three digit of its rank. The digits are grouped away one after another, and
each grouping nests the structs of a run in their parent. That happens within blocks of a fixed number of nodes. The
digests of the blocks are the nodes of the next round, so no task ever holds more than a block. On the way back the
nested structs are exploded again, and each level adds the others of a run to the proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from devicelens.llm.common import cut
from devicelens.operators.ranking import rank_within_groups

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or as ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def run_digest(*digests: Column) -> Column:
    """SHA-256 of arrays of digests, all joined."""
    return F.sha2(F.array_join(F.concat(*digests), ""), 256)


def build_manifest(rows: DataFrame, fields: Sequence[str], key: str, group: str, keep: Sequence[str] = ()) -> DataFrame:
    """(key, leaf, subroot, root, proof and the columns ``keep``) of every row.

    Rows stand by key within their group, groups by value; null comes first in both. Rows with equal keys stand by
    their digests, and repeated rows are leaves of their own. proof holds a struct for every level from the leaf to the root: the
    digests ``before`` and ``after`` the row's own in its run, either of which may be empty.
    """
    item = F.struct(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`") for c in keep])
    leaves = cut(rows.select(F.col(f"`{group}`").alias("tree"), row_digest(*[f"`{f}`" for f in fields]).alias("digest"),
                             F.col(f"`{key}`").alias("key"), item.alias("item")))
    ranked = rank_within_groups(leaves, ["tree"], ["key", "digest"], "rank", "size")
    proved = _prove(ranked.withColumn("rank", F.col("rank") - 1), _join_groups)
    return proved.select(F.col("item.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                         *[F.col(f"item.`{c}`") for c in keep])


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: run_digest(level["before"], F.array(node), level["after"]))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests in a proof, from the leaf to the root."""
    return run_digest(F.flatten(F.transform(proof, lambda level: F.concat(level["before"], level["after"]))))


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(item, digest, subroot, root, proof) for nodes (tree, rank, size, digest, item); size counts a tree's nodes.

    finish does the same for the roots of the trees.
    """
    digits = [f"_{level}" for level in range(LEVELS)]
    place = lambda level: (F.floor(F.col("rank") / RUN ** level) % RUN).cast("int").alias(digits[level])
    blocks = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), "digest", "item",
                          *map(place, range(LEVELS))).repartition("tree", "block")
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("place"), "digest", "item")))
        blocks = blocks.groupBy("tree", "size", "block", *digits[level + 1:]).agg(run.alias("item")) \
            .withColumn("digest", F.when(F.col("size") > RUN ** level, run_digest(F.col("item.digest")))
                        .otherwise(F.col("item")[0]["digest"]))
    blocks = cut(blocks)
    upper = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                          F.struct("tree", "block").alias("item"))
    single = upper.where("size > 1").isEmpty()
    above = (finish(upper) if single else _prove(upper, finish)).select("item.*", "subroot", "root", "proof")
    # A block meets the proof of its root by grouping: each pair of tree and block has one row on either side.
    held = ["size", "item", "subroot", "root", "proof"]
    found = blocks.drop("digest").unionByName(above, allowMissingColumns=True).groupBy("tree", "block") \
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in held])
    for level in reversed(range(LEVELS)):
        node = F.col("node")
        found = found.withColumn("node", F.explode("item"))
        others = F.struct(F.filter("item", lambda n: n["place"] < node["place"])["digest"].alias("before"),
                          F.filter("item", lambda n: n["place"] > node["place"])["digest"].alias("after"))
        proof = F.when(F.col("size") > RUN ** level, F.concat(F.array(others), "proof")).otherwise(F.col("proof"))
        found = found.select("size", "subroot", "root", proof.alias("proof"), node["digest"].alias("digest"),
                             node["item"].alias("item"))
    return found.drop("size")


def _join_groups(roots: DataFrame) -> DataFrame:
    """The groups' roots become the leaves of one more tree."""
    ranked = rank_within_groups(roots.drop("rank", "size"), [], ["tree"], "rank")
    nodes = ranked.select(F.lit(0).alias("tree"), (F.col("rank") - 1).alias("rank"), F.lit(roots.count()).alias("size"),
                          "digest", "item")
    return _prove(nodes, _top).withColumn("subroot", F.col("digest"))


def _top(root: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<before:array<string>,after:array<string>>>")
    return root.select("item", "digest", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                       none.alias("proof"))
