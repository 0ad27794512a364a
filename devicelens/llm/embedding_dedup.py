"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots in order. Each pivot has an inverted list of the vectors that
name it. Two vectors of a list are linked if their cosine is high enough. A pair counts in the list of the
smallest pivot it shares and in no other. Lists with many entries are dealt in pairs of blocks, so a dense
region is spread over many tasks.

No two pivots lie close together. Near copies then see the same few pivots well apart and name the same ones,
however many copies there are; among many pivots inside their own group each would name others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import connected_components, cut, join_labels
from devicelens.llm.vectors import sample_rows, unit_rows, usable

BLOCK = 2_048


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, named: int) -> np.ndarray:
    """Indexes of each row's nearest pivots, nearest first."""
    named = min(named, len(pivots))
    near = rows @ pivots.T
    some = np.argpartition(-near, named - 1, axis=1)[:, :named]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def spread_out(rows: np.ndarray, at_most: int, max_cosine: float = 0.5) -> np.ndarray:
    """The first at_most unit rows whose cosine to every row taken before them is max_cosine or less."""
    kept = rows[:0]
    for start in range(0, len(rows), 256):
        part = rows[start:start + 256]
        part = part[(part @ kept.T).max(1, initial=-1) <= max_cosine]
        close, taken = part @ part.T > max_cosine, np.zeros(len(part), bool)
        for i in range(len(part)):
            taken[i] = not close[i, taken].any()
        kept = np.concatenate([kept, part[taken]])
    return kept[:at_most]


def vector_links(distinct: DataFrame, vector: str, count: int, min_cosine: float, named: int,
                 pivots_per_row: float = 0.005) -> DataFrame:
    """(node, links, root) once for each block pair in which a node has links.

    links adds up the ``copies`` of the linked nodes; root is the smallest node reached inside the block pair.
    The number of pivots grows with the rows, up to 4,096; they are spread-out vectors of a sample.
    """
    wanted = int(np.clip(count * pivots_per_row, 64, 4_096))
    pivots = spread_out(sample_rows(distinct, vector, 2 * wanted, count), wanted)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["pivots"] = list(nearest_pivots(unit_rows(frame[vector]), pivots, named).astype(np.int32))
            yield frame

    described = cut(distinct.select("node", "copies", vector).mapInPandas(
        describe, f"node long, copies long, `{vector}` {distinct.schema[vector].dataType.simpleString()}, "
                  "pivots array<int>"))
    sizes = np.zeros(len(pivots), np.int64)
    for r in described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count().collect():  # a row for each pivot
        sizes[r["pivot"]] = r["count"]
    blocks = F.array(*[F.lit(int(n)) for n in -(-sizes // BLOCK)])
    # a vector of block b meets every block, as the first of a pair with later ones and the second with earlier ones
    dealt = described.withColumn("pivot", F.explode("pivots")).withColumn("n", blocks[F.col("pivot")]) \
        .withColumn("b", F.pmod(F.xxhash64("node"), F.col("n")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))) \
        .select("pivot", F.least("b", "other").alias("i"), F.greatest("b", "other").alias("j"),
                (F.col("b") > F.col("other")).alias("second"), "node", "copies", vector, "pivots")

    def verify(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        pivot, i, j = key
        frame = frame.sort_values("node", ignore_index=True)
        rows, copies = unit_rows(frame[vector]), frame["copies"].to_numpy()
        names = np.zeros((len(rows), len(pivots)), np.float32)
        names[np.arange(len(rows))[:, None], np.stack(frame["pivots"].to_numpy())] = 1
        earlier = names[:, :pivot][:, names[:, :pivot].any(0)]
        second = frame["second"].to_numpy(bool)
        left, right = (np.arange(len(rows)),) * 2 if i == j else (np.flatnonzero(~second), np.flatnonzero(second))
        links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start in range(0, len(left) if len(right) else 0, 256):
            part = left[start:start + 256]
            near = rows[part] @ rows[right].T >= min_cosine
            if i == j:
                near &= part[:, None] < right
            some = near.any(1)
            part, near = part[some], near[some]
            near &= earlier[part] @ earlier[right].T == 0
            links[part] += near @ copies[right]
            links[right] += copies[part] @ near
            a, b = np.nonzero(near & (labels[part][:, None] != labels[right]))
            labels = join_labels(labels, part[a], right[b])
        node = frame["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links, "root": node[labels]})[links > 0]

    return dealt.groupBy("pivot", "i", "j").applyInPandas(verify, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = 0.9, named: int = 12) -> DataFrame:
    """The columns of vectors, and n_links, component_id and kept (the id is its component's smallest).

    Equal vectors are linked without a search. Vectors that are null, zero or hold null or non-finite
    components have no links and are their own component. Columns of vectors with the names of the three are replaced.
    """
    vectors = vectors.drop("n_links", "component_id", "kept")
    sound = usable(vectors, vector)
    distinct = cut(vectors.where(sound).groupBy(vector).agg(F.count("*").alias("copies"), F.min(vec_id).alias("_first")))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id())
    if not (count := distinct.count()):
        return vectors.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col(vec_id), "kept": F.lit(True)})
    found = cut(vector_links(distinct, vector, count, min_cosine, named))
    roots = connected_components(vectors.sparkSession, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    links = found.groupBy(F.col("node").alias("_linked")).agg(F.sum("links").alias("_links"))
    facts = distinct.join(roots, F.col("node") == F.col("_node"), "left") \
        .join(links, F.col("node") == F.col("_linked"), "left") \
        .withColumn("_root", F.coalesce("_root", "node"))
    smallest = facts.groupBy("_root").agg(F.min("_first").alias("component_id"))
    facts = facts.join(smallest, "_root").select(
        F.col(vector).alias("_vector"), "component_id",
        (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"))
    out = vectors.withColumn("_sound", sound)
    rest = out.where(~F.col("_sound")).select(*vectors.columns, F.lit(0).cast("long").alias("n_links"),
                                              F.col(vec_id).alias("component_id"))
    out = out.where("_sound").join(facts, F.col(vector) == F.col("_vector")) \
        .select(*vectors.columns, "n_links", "component_id")
    return out.unionByName(rest).withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(False)))
