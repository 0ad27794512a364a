"""Pack tokenised documents into sequences of a fixed length, shortest pack first.

Documents longer than a sequence are cut. What counts is only how many pieces there are of each length, so
the packing is worked out on that histogram: lengths are placed longest first, each into the kind of pack
that is shortest so far, and the counts of packing patterns are updated. Pieces then find their place by
their rank among all pieces of the same length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from devicelens.llm.common import cut, map_texts, running_offset

# Words of Latin letters without combining marks, perhaps with a full stop or comma.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
WORD_END = b"\xff"  # not part of any UTF-8 text
CACHED = 250_000


class WordTokenizer(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    For vocabularies that drop white space and mark word ends, the ids of a text are those of its words. A
    plain word goes straight to a merge engine loaded with the same vocabulary, anything else to the
    tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, rank in vocabulary.items():
            stem = token.removesuffix("</w>")
            if all(c in byte for c in stem) and not token.startswith("<|"):
                ranks[bytes(byte[c] for c in stem) + WORD_END * (stem != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            ids = self.merge(plain[1].lower().encode() + WORD_END)
            if plain[2]:
                ids = ids + self.merge(plain[2].encode() + WORD_END)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = np.array(ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        if re.search("[\x1c-\x1f]", text):  # white space to Python alone
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, text: str = "text") -> DataFrame:
    """The other columns of docs and, for each piece, start, length, ids_crc32 and doc_tokens.

    A document is its token ids and end_id; null text is empty. Only its last piece may be shorter than a
    sequence.
    """
    end = np.array([end_id], "<u4").tobytes()

    def build():
        encode = word_tokenizer(tokenizer).encode

        def count(values: list) -> dict:
            ids = [encode(t or "") + end for t in values]
            return {"doc_tokens": [len(b) // 4 for b in ids],
                    "_crcs": [[zlib.crc32(b[i:i + 4 * length]) for i in range(0, len(b), 4 * length)] for b in ids]}
        return count
    made = map_texts(docs, text, build, "doc_tokens long, _crcs array<long>")
    keep = [c for c in made.columns if c != "_crcs"]
    made = made.select(*keep, F.posexplode("_crcs").alias("_piece", "ids_crc32"))
    return made.withColumn("start", F.col("_piece").cast("long") * length) \
        .withColumn("length", F.least(F.lit(length), F.col("doc_tokens") - F.col("start"))).drop("_piece")


def pack_histogram(histogram: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each) for a histogram of lengths, none above ``length``."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by the room that is left
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max(packs, default=0)  # the shortest packs
            if room < size:  # open new packs; the next of this size always goes to the one just opened
                fit = min(left, length // size)
                room, opened = length - fit * size, (size,) * fit
                packs[room][opened] = packs[room].get(opened, 0) + left // fit
                left %= fit
                continue
            lengths, count = packs[room].popitem()
            used = min(left, count)
            if count > used:
                packs[room][lengths] = count - used
            elif not packs[room]:
                del packs[room]
            longer = (*lengths, size)
            packs[room - size][longer] = packs[room - size].get(longer, 0) + used
            left -= used
    return [(count, lengths) for room in sorted(packs) for lengths, count in sorted(packs[room].items())]


def pack(pieces: DataFrame, length: int = 4096, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` (from 0, without gaps) and ``offset`` to pieces with a column ``length``.

    pieces must read the same rows each time (a checkpoint or a table). The driver sees the histogram, at
    most one row for each possible length.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = defaultdict(list), 0
    for count, lengths in pack_histogram(histogram, length):
        offset = 0
        for size in lengths:
            slots[size].append((count, sequence, offset))
            offset += size
        sequence += count
    table = {}
    for size, places in slots.items():
        counts, first, offset = np.array(places, np.int64).T
        table[size] = (np.cumsum(counts) - counts, first, offset)
    ranked = running_offset(pieces.withColumn("_one", F.lit(1)), "length", "_one", list(order), "_rank").drop("_one")
    schema = StructType([f for f in ranked.schema if f.name != "_rank"]) \
        .add("sequence_id", "long").add("offset", "long")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank, sizes = frame["_rank"].to_numpy(), frame["length"].to_numpy()
            ids, offsets = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for size in np.unique(sizes):
                at = sizes == size
                start, first, offset = table[size]
                slot = np.searchsorted(start, rank[at], "right") - 1
                ids[at], offsets[at] = first[slot] + rank[at] - start[slot], offset[slot]
            yield frame.drop(columns="_rank").assign(sequence_id=ids, offset=offsets)
    return ranked.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 2,
                   order: tuple[str, ...] = ("doc_id", "start", "ids_crc32")) -> DataFrame:
    """Tokenise and pack: one row for each piece, with its sequence and its offset there.

    tokenizer is the path of a tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    Rows with equal ``order`` are alike to the packing and may swap places. Columns of docs with the names of results
    are replaced.
    """
    docs = docs.drop("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut(token_pieces(docs, tokenizer, length, end_id)), length, order)
