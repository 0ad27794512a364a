"""Near-duplicate documents by SimHash fingerprints, linked with a self-join of their binary trie.

A fingerprint has a bit set if over half of the text's word shingles have it set in their XXH64 hash. The
trie of all distinct fingerprints is walked in pairs of nodes: a pair carries the number of bits in which
its two prefixes differ and is dropped as soon as that exceeds the allowed distance. The upper levels of
the trie are dealt out as pairs of subtrees, one group each; the lower levels are walked inside a task on
sorted arrays. Subtrees with many fingerprints are dealt in blocks, so no task gets more than a bounded
number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import connected_components, cut, join_labels, map_texts

SEED = 42
SUBTREE = 16_384  # fingerprints that one side of a group holds, about
SLICE = 65_536    # shingles hashed at once
FEW = 256         # node pairs with at most this many combinations are compared directly


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, counts = partial(xxhash.xxh64_intdigest, seed=SEED), np.zeros(64, np.int64)
    total = len(words) - shingle_words + 1
    for start in range(0, total, SLICE):
        part = words[start:start + SLICE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(digest, shingles), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The columns of docs without the text, and ``fingerprint`` (the 64 bits as a signed long)."""
    def build():
        return lambda texts: {"fingerprint": np.array(
            [fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}
    return map_texts(docs.withColumn(text, F.col(text).cast("binary")), text, build, "fingerprint long")


def linked(left: np.ndarray, right: np.ndarray, depth: int, distance: int,
           limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted arrays whose values differ in at most ``limit`` bits.

    All values of an array share their first ``depth`` bits, in which the arrays differ by ``distance``.
    """
    pairs = np.array([[0, len(left), 0, len(right), distance]], np.int64).T
    while pairs.size:
        a0, a1, b0, b1, apart = pairs
        few = (a1 - a0) * (b1 - b0) <= FEW
        yield from compared(left, right, pairs[:, few], limit)
        a0, a1, b0, b1, apart = pairs = pairs[:, ~few]
        if not pairs.size:
            return
        bit = np.uint64(1) << np.uint64(63 - depth)
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
        middle = lambda values, lo, hi: np.clip(np.searchsorted(values, (values[lo] & above) | bit), lo, hi)
        am, bm = middle(left, a0, a1), middle(right, b0, b1)
        pairs = np.concatenate([
            np.stack([a0, am, b0, bm, apart]), np.stack([am, a1, bm, b1, apart]),
            np.stack([a0, am, bm, b1, apart + 1]), np.stack([am, a1, b0, bm, apart + 1])], axis=1)
        pairs = pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= limit)]
        depth += 1


def compared(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, limit: int,
             step: int = 8_192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every combination in small node pairs, a bounded number at a time."""
    for start in range(0, pairs.shape[1], step):
        a0, a1, b0, b1, _ = pairs[:, start:start + step]
        wide = b1 - b0
        size = (a1 - a0) * wide
        which = np.repeat(np.arange(len(size)), size)
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        i, j = a0[which] + k // wide[which], b0[which] + k % wide[which]
        near = np.bitwise_count(left[i] ^ right[j]) <= limit
        yield i[near], j[near]


def reordered(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Bit order[0] of each value becomes the highest bit, and so on."""
    out = np.zeros_like(values)
    for place, bit in enumerate(order):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(63 - place)
    return out


def fingerprint_links(distinct: DataFrame, max_bits: int, subtree: int = SUBTREE) -> DataFrame:
    """Links (a, b) that join distinct fingerprints exactly as all pairs within max_bits would.

    Within a group only one link a fingerprint leaves the task, to the smallest one it is connected with.
    """
    ones = [F.sum(F.shiftrightunsigned("fingerprint", bit).bitwiseAND(F.lit(1))).alias(f"b{bit}")
            for bit in range(64)]
    count, *ones = distinct.agg(F.count("*"), *ones).first()
    order = sorted(range(64), key=lambda bit: (abs(2 * (ones[bit] or 0) - count), bit))  # even bits come first
    depth = min(20, max(0, int(np.ceil(np.log2(max(count, 1) / subtree)))))
    masks = [sum(1 << bit for bit in bits) for n in range(min(max_bits, depth) + 1)
             for bits in combinations(range(depth), n)]
    prefix = sum((F.shiftrightunsigned("fingerprint", bit).bitwiseAND(F.lit(1)) * (1 << (depth - 1 - place))
                  for place, bit in enumerate(order[:depth])), F.lit(0).cast("long"))
    # at most count / (2 * subtree) prefixes are this heavy
    blocks = {r["prefix"]: -(-r["count"] // subtree)
              for r in distinct.groupBy(prefix.alias("prefix")).count().where(F.col("count") > 2 * subtree)
              .collect()} if count > 2 * subtree else {}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each subtree pair, the values that these rows add to one of its sides, packed in one row."""
        count_of = lambda prefixes: pd.Series(prefixes).map(blocks).fillna(1).to_numpy(np.int64) \
            if blocks else np.ones_like(prefixes)
        for frame in frames:
            values = np.sort(reordered(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), order))
            own = (values >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(values), np.int64)
            block = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % count_of(own)
            at = np.lexsort((block, own))
            own, block, values = own[at], block[at], values[at]
            first = np.flatnonzero(np.diff(own, prepend=-1).astype(bool) | np.diff(block, prepend=-1).astype(bool))
            packed = np.array([part.tobytes() for part in np.split(values, first[1:])], object)
            own, block = own[first], block[first]
            for mask in masks:
                theirs = count_of(own ^ mask)
                for k in range(int(theirs.max(initial=0))):
                    at = theirs > k
                    mine, far = np.stack([own, block])[:, at], np.stack([own ^ mask, np.full_like(own, k)])[:, at]
                    second = (mine[0] > far[0]) | ((mine[0] == far[0]) & (mine[1] > far[1]))
                    (p, i), (q, j) = np.where(second, far, mine), np.where(second, mine, far)
                    yield pd.DataFrame({"p": p, "i": i, "q": q, "j": j, "second": second, "packed": packed[at]})

    def walk(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        p, i, q, j = (int(x) for x in key)
        side = lambda second: np.sort(np.frombuffer(b"".join(frame["packed"][frame["second"] == second]), np.uint64))
        left = side(False)
        right = left if (p, i) == (q, j) else side(True)
        both = left if right is left else np.concatenate([left, right])
        shift, labels = len(both) - len(right), np.arange(len(both))
        if len(left) and len(right):
            for a, b in linked(left, right, depth, (p ^ q).bit_count(), max_bits):
                labels = join_labels(labels, a, b + shift)
        apart = labels != np.arange(len(both))
        back = [63 - order.index(63 - place) for place in range(64)]
        plain = lambda x: reordered(x, back).view(np.int64)
        return pd.DataFrame({"a": plain(both[apart]), "b": plain(both[labels[apart]])})

    dealt = distinct.select("fingerprint").mapInPandas(
        deal, "p long, i long, q long, j long, second boolean, packed binary")
    return dealt.groupBy("p", "i", "q", "j").applyInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: its other columns, ``fingerprint``, ``component_id`` and ``component``.

    component_id is the smallest id reachable over fingerprints at most max_bits apart; component is the
    smallest fingerprint there and tells groups apart even if ids are null or repeated. Equal fingerprints
    are linked, texts without words too (fingerprint 0). Null text counts as empty. An empty table gives
    an empty result. Columns of docs with the names of the three are replaced.
    """
    docs = docs.drop("fingerprint", "component_id", "component")
    prints = cut(add_fingerprints(docs, text, shingle_words))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first")))
    roots = connected_components(docs.sparkSession, fingerprint_links(distinct, max_bits))
    distinct = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("component"))
    smallest = distinct.groupBy("component").agg(F.min("_first").alias("component_id"))
    classes = distinct.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """docs without near-duplicates: of each group the row with the smallest id stays (null ids come last).

    A row is known by a hash of its id and text; rows alike in both are one document.
    """
    key = F.xxhash64(doc_id, text)
    groups = near_duplicates(docs.select(doc_id, text, key.alias("_key")), doc_id, text, shingle_words, max_bits)
    rows = groups.groupBy("component", "_key").agg(F.count("*").alias("_rows"), F.first(doc_id).alias("_id"))
    order = F.struct(F.col("_id").isNull(), "_id", "_key")
    chosen = cut(rows.groupBy("component").agg(F.min_by(F.struct("_key", "_rows"), order).alias("_one"))
                 .select(F.col("_one._key").alias("_chosen"), "_one._rows"))
    kept = docs.withColumn("_key", key).join(chosen, F.col("_key") == F.col("_chosen"))
    if chosen.where("_rows > 1").isEmpty():
        return kept.select(*docs.columns)
    once = kept.where("_rows > 1").dropDuplicates(["_key"])
    return kept.where("_rows = 1").unionByName(once).select(*docs.columns)
