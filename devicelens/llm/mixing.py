"""Mix sources to target weights in blocks of words.

The texts of a source, laid end to end, are cut into blocks of a fixed number of words. The mix is a row of
output shards; each shard draws how many of its slots go to each source. The slots of a source, counted
over all shards, run through a pseudorandom permutation of its blocks, again from the start with another
permutation once all are used. A join by block index then brings the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import cut, map_texts, running_offset

WORD = r"[^\x20\x09-\x0D]+"
LEAST_BLOCKS = 100  # a smaller source gets shorter blocks, so that whole blocks come near its target


def share_targets(sizes: dict, weights: dict, total: float, most: float = 3.0) -> dict[object, float]:
    """Split total by weight; a source stops at ``most`` times its size and the others share the excess."""
    targets, open_ = {}, {s for s in sizes if sizes[s] > 0}
    left = float(total)
    while open_:
        each = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * each > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else weights[s] * each
        left -= sum(most * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def draw_shards(slots: np.ndarray, per_shard: int, seed: int) -> np.ndarray:
    """shards x sources: multinomial draws, with weights of what is still owed to each source.

    Nothing is drawn beyond what is owed, so the columns add up to ``slots``.
    """
    rng, left, out = np.random.default_rng(seed), slots.astype(np.int64).copy(), []
    while left.sum():
        want = min(per_shard, int(left.sum()))
        got = np.minimum(rng.multinomial(want, left / left.sum()), left)
        while (short := want - got.sum()) > 0:
            rest = left - got
            got += np.minimum(rng.multinomial(short, rest / rest.sum()), rest)
        out.append(got)
        left -= got
    return np.array(out, np.int64).reshape(len(out), len(slots))


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key: a four-round Feistel network.

    Values that fall outside the range are sent through again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, key = index.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right, k = out[todo] >> half, out[todo] & low, key[todo]
        for turn in range(4):
            mixed = (right + k * np.uint64(8) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def plan_mix(docs: DataFrame, source: str = "source", size: str = "size", order: tuple[str, ...] = ("doc_id",),
             cycle: tuple[int, ...] = (1, 2, 3), most: float = 3.0, block_words: int = 128,
             shard_slots: int = 65_536, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Decide what the mix takes: (docs with their source's size and target, pieces).

    Sources by code point, null last, get the weights of the cycle in turn. docs must read the same rows
    each time (a checkpoint or a table) and have a column ``_row`` that tells its rows apart. pieces holds
    (_row, first_word, words, times) for every part of a document that the mix takes.
    One row a source reaches the driver.
    """
    spark = docs.sparkSession
    sizes = {r[0]: int(r[1] or 0) for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    targets = share_targets(sizes, weights, sum(sizes.values()), most)
    lengths = [max(1, min(block_words, sizes[s] // LEAST_BLOCKS)) for s in names]
    blocks = np.array([-(-sizes[s] // length) for s, length in zip(names, lengths)], np.int64)
    # blocks are equal but for a source's last, so slots follow from the mean size of its blocks
    slots = np.array([round(targets[s] * b / sizes[s]) if sizes[s] else 0 for s, b in zip(names, blocks)], np.int64)
    shards = draw_shards(slots, shard_slots, seed)
    first = np.cumsum(shards, 0) - shards
    shard, which = np.nonzero(shards)
    # Arrow tables reach the tasks without Python workers of their own
    drawn = pa.table({"shard": shard, "_which": which, "first": first[shard, which], "count": shards[shard, which]})

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, s, start, count in frame.itertuples(index=False):
                slot = np.arange(start, start + count)
                block = permuted(slot % blocks[s], int(blocks[s]), seed + s * 1_009 + slot // blocks[s] * 1_000_003)
                yield pd.DataFrame({"_which": s, "block": block})

    times = spark.createDataFrame(drawn).repartition(max(1, min(len(drawn), spark.sparkContext.defaultParallelism * 4)), "shard", "_which") \
        .mapInPandas(fill, "_which long, block long").groupBy("_which", "block").agg(F.count("*").alias("times"))

    facts = spark.createDataFrame(pa.table({
        "_which": pa.array(range(len(names)), pa.int64()), "_source": pa.array(names, pa.string()),
        "source_size": pa.array([sizes[s] for s in names], pa.int64()),
        "target": pa.array([targets[s] for s in names], pa.float64()), "_length": pa.array(lengths, pa.int64())}))
    docs = docs.join(F.broadcast(facts), docs[source].eqNullSafe(facts["_source"])).drop("_source")
    placed = running_offset(docs.where(F.col(size) > 0).select("_row", "_which", "_length", size, *order), "_which", size,
                            [*order, "_row"], "_from")
    end, length = F.col("_from") + F.col(size), F.col("_length")
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("_from") / length), F.floor((end - 1) / length))))
    start = F.greatest(F.col("block") * length, "_from")
    parts = parts.select("_row", "_which", "block", (start - F.col("_from")).alias("first_word"),
                         (F.least((F.col("block") + 1) * length, end) - start).alias("words"))
    return docs.drop("_which", "_length"), parts.join(times, ["_which", "block"]).select("_row", "first_word", "words", "times")


def numbered(docs: DataFrame) -> DataFrame:
    """docs written once, with ``_row`` telling the rows apart."""
    return cut(docs).withColumn("_row", F.monotonically_increasing_id())


def words_taken(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The other columns of docs and size, source_size, target and ``taken``, the words that the mix takes.

    Null and empty texts have size 0 and nothing taken; sources without words have target 0. Columns of docs with the
    names of these four are replaced.
    """
    sized = docs.drop("source_size", "target", "taken").withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")).drop(text)
    planned, pieces = plan_mix(numbered(sized), **options)
    taken = pieces.groupBy("_row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return planned.join(taken, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop("_row")


def passes(text: str, pieces: list[tuple[int, int, int]]) -> list[str]:
    """One text for each time the mix reads the document: what it takes then, neighbouring pieces together."""
    pieces = sorted(pieces)
    spans = [m.span() for m in re.finditer(WORD, text)]
    out = []
    for turn in range(max(times for *_, times in pieces)):
        runs: list[list[int]] = []
        for first, words, times in pieces:
            if times > turn:
                if runs and runs[-1][1] == first:
                    runs[-1][1] += words
                else:
                    runs.append([first, first + words])
        whole = runs == [[0, len(spans)]]
        out.append(text if whole else "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in runs))
    return out


def mixed_texts(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of docs: a row for each pass over a document, holding what is taken.

    A document that the mix takes whole keeps its text as it is; where only some blocks are taken, the text
    holds those. Texts without words are not part of a mix.
    """
    columns = docs.columns
    rows = numbered(docs.withColumn("_size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")))
    needed = {"_row", "_size", options.get("source", "source"), *options.get("order", ("doc_id",))}
    _, pieces = plan_mix(rows.select(*needed), size="_size", **options)
    plan = pieces.groupBy("_row").agg(F.collect_list(F.struct("first_word", "words", "times")).alias("_plan"))
    build = lambda: lambda read: {"_texts": [passes(r["text"], [tuple(p.values()) for p in r["plan"]]) for r in read]}
    both = rows.join(plan, "_row").withColumn("_read", F.struct(F.col(text).alias("text"), F.col("_plan").alias("plan")))
    return map_texts(both.drop(text, "_plan", "_row", "_size"), "_read", build, "_texts array<string>") \
        .withColumn(text, F.explode("_texts")).select(*columns)
