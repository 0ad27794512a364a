"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own centroids, so an entry lies in the
cell of a pair of centroids. A query visits cells in the order of the summed distance of its halves to the
two centroids, taken from a heap, until it has reached a certain share of all entries; those are ranked by
their exact cosine. The share is measured on a sample, as the one with which the true neighbours are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from devicelens.llm.common import cut
from devicelens.llm.vectors import sample_rows, unit_rows, usable

GROUP = 8_192  # entries ranked in one task at a time


def centroids(rows: np.ndarray, count: int, seed: int = 5, turns: int = 12) -> np.ndarray:
    """Lloyd's k-means; a centroid without rows stays where it is."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(turns):
        own = nearest(rows, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for the part that is the same for all centres."""
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return nearest(rows[:, :half], self.first), nearest(rows[:, half:], self.second)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.distances(rows)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visit(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Cells by summed distance until they hold ``enough`` entries; a and b are one query's distances."""
        near_a, near_b, wide = np.argsort(a, kind="stable"), np.argsort(b, kind="stable"), len(self.second)
        heap, out, seen = [(a[near_a[0]] + b[near_b[0]], 0, 0)], [], 0
        while heap and seen < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(near_a[i]) * wide + int(near_b[j])
            if sizes[cell]:
                out.append(cell)
                seen += sizes[cell]
            if j + 1 < wide:
                heapq.heappush(heap, (a[near_a[i]] + b[near_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):  # each pair enters the heap from one side only
                heapq.heappush(heap, (a[near_a[i + 1]] + b[near_b[0]], i + 1, 0))
        return out


def needed_share(index: MultiIndex, rows: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """The share of entries to visit so that this part of the true neighbours lies in the visited cells."""
    some, cells = rows[:queries], index.cells(rows)
    near = some @ rows.T
    near[np.arange(len(some)), np.arange(len(some))] = -2
    true = np.argsort(-near, axis=1)[:, :k]
    a, b = index.distances(some)
    size = np.bincount(cells, minlength=len(index.first) * len(index.second))
    summed = (a[:, :, None] + b[:, None, :]).reshape(len(some), -1)
    before = np.stack([(size * (row <= row[cells[near_]][:, None])).sum(1) for row, near_ in zip(summed, true)])
    return float(np.quantile(before / len(rows), recall))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding", recall: float = 0.97, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query, ties to the smaller id.

    queries are rows of vectors; a query is no neighbour of itself, but other rows with an equal vector are.
    Rows whose vector is null, zero or holds null or non-finite components take no part. ``sample`` bounds
    the rows that the index is fitted on; all rows are indexed.
    """
    sound = usable(vectors, vector)
    # of equal vectors the k + 1 smallest ids suffice
    first = Window.partitionBy(vector).orderBy(vec_id)
    distinct = vectors.where(sound).select(vec_id, vector).withColumn("_n", F.row_number().over(first)) \
        .where(F.col("_n") <= k + 1).groupBy(vector).agg(F.sort_array(F.collect_list(vec_id)).alias("ids"))
    distinct = cut(distinct).withColumn("node", F.monotonically_increasing_id())
    asked = cut(queries.where(sound).select(F.col(vec_id).alias("query_id"), F.col(vector).alias("_asked"))) \
        .withColumn("_query", F.monotonically_increasing_id())
    count = distinct.count()
    result = f"query_id {vectors.schema[vec_id].dataType.simpleString()}, rank int, " \
             f"vec_id {vectors.schema[vec_id].dataType.simpleString()}, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], result)

    rows = sample_rows(distinct, vector, sample, count)
    half = max(1, rows.shape[1] // 2)
    width = int(np.clip(np.sqrt(count / 50), 1, 256))
    index = MultiIndex(centroids(rows[:, :half], width), centroids(rows[:, half:], width))
    share = needed_share(index, rows, k, recall)
    kind = distinct.schema[vector].dataType.simpleString()

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=index.cells(unit_rows(frame[vector])))
    entries = cut(distinct.select("node", vector).mapInPandas(file, f"node long, `{vector}` {kind}, cell long"))
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in entries.groupBy("cell").count().collect():  # a row for each cell
        sizes[r["cell"]] = r["count"]
    # small cells lie together in a group, a large one is spread over several
    spread = np.maximum(1, -(-sizes // GROUP))
    group = np.where(spread > 1, 0, np.cumsum(np.where(spread > 1, 0, sizes)) // GROUP)
    group = np.where(spread > 1, group.max() + 1 + np.cumsum(np.where(spread > 1, spread, 0)) - spread, group)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cell, node = frame["cell"].to_numpy(), frame["node"].to_numpy()
            mixed = (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            yield frame.assign(part=group[cell] + mixed.astype(np.int64) % spread[cell])
    entries = entries.mapInPandas(place, f"node long, `{vector}` {kind}, cell long, part long")

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for near_a, near_b, (_, row) in zip(*index.distances(unit_rows(frame[vector])), frame.iterrows()):
                by_part: dict[int, list[int]] = {}
                for cell in index.visit(near_a, near_b, sizes, share * count):
                    for part in range(group[cell], group[cell] + spread[cell]):
                        by_part.setdefault(int(part), []).append(cell)
                yield pd.DataFrame({"part": list(by_part), "home": row["part"], "query": row["node"],
                                    "asked": [row[vector]] * len(by_part), "cells": list(by_part.values())})
    who = asked.select("_asked").distinct()
    visits = cut(entries.join(who, F.col(vector) == F.col("_asked"), "left_semi").mapInPandas(
        visit, f"part long, home long, query long, asked {kind}, cells array<long>"))
    meetings = visits.select(F.col("part").alias("_part"), "home").distinct()
    meeting = entries.join(meetings, F.col("part") == F.col("_part")).drop("_part")
    asking = visits.toDF("visited", "from", *visits.columns[2:])

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64"})
        rows, cells, nodes, out = unit_rows(left[vector]), left["cell"].to_numpy(), left["node"].to_numpy(), []
        for start in range(0, len(right), 256):
            part = right.iloc[start:start + 256]
            near = unit_rows(part["asked"]) @ rows.T
            for query, visited, scores in zip(part["query"], part["cells"], near):
                scores = np.where(np.isin(cells, visited), scores, -np.inf)
                top = np.flatnonzero(scores >= np.partition(scores, -min(k + 1, len(scores)))[-min(k + 1, len(scores))])
                top = top[np.isfinite(scores[top])]
                out.append(pd.DataFrame({"query": query, "node": nodes[top], "score": scores[top]}))
        return pd.concat(out)
    found = meeting.groupBy("part", "home").cogroup(asking.groupBy("visited", "from")) \
        .applyInPandas(rank, "query long, node long, score double")

    nearest_ = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    named = found.join(distinct.select("node", "ids"), "node") \
        .select("query", "node", "score", "ids", F.posexplode("ids").alias("_at", "id")) \
        .withColumn("_n", F.row_number().over(nearest_)).where(F.col("_n") <= k + 1)
    own = distinct.select(F.col("node").alias("_own"), F.col(vector).alias("_vector"))
    asked = asked.join(own, F.col("_asked") == F.col("_vector"))
    itself = (F.col("node") == F.col("_own")) & (F.col("id") == F.col("query_id")) \
        & (F.col("_at") == F.array_position("ids", F.col("query_id")) - 1)
    best = Window.partitionBy("_query").orderBy("_n")
    return asked.join(named, F.col("_own") == F.col("query")).where(~F.coalesce(itself, F.lit(False))) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
