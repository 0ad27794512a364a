"""Token ids on disk: files of zstandard frames, one document each, that can be read at any place.

A file is a series of independent zstandard frames and ends with a seek table, which holds each frame's sizes and
the checksum of its content (the low half of its XXH64). That is the public seekable zstandard format, so any
zstandard program can unpack a file whole. A reader that wants a few documents reads the table and decompresses
their frames alone. A frame holds token ids as little-endian unsigned 32-bit integers. Before the seek table, a
frame that other programs skip names the documents and their numbers of ids.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

DIRECTORY, SEEK_TABLE = 0x184D2A50, 0x184D2A5E  # frames that decompressors skip
SEEKABLE = 0x8F92EAB1  # last four bytes of a file
HAS_CHECKSUMS = 0x80
FRAME_IDS = 1 << 24  # ids in a frame; a longer document goes on in the next frame
BATCH_BYTES = 16 << 20

# How byte-level vocabularies cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Anything but Latin letters, common signs and plain white space, on which two versions of Unicode might differ.
UNCOMMON = re.compile("[^\t\n\r -~¡-ɏ‐-‧€]")


class ByteTokenizer:
    """Token ids of texts under a byte-level vocabulary file, as little-endian 32-bit integers.

    Texts of common characters go to a faster merge engine loaded with the same vocabulary.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in self.tokenizer.get_vocab().items()
                 if token not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, sorted(added))) or r"(?!)")

    def encode(self, text: str) -> bytes:
        if UNCOMMON.search(text) or self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def skipped_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def pack_file(place: tuple[int, int], keys: list, counts: list[int], frames: list[tuple[bytes, int, int]]) -> bytes:
    """A whole file of (compressed bytes, size before, checksum); place orders the files of a folder."""
    names = json.dumps({"place": place, "keys": keys, "counts": counts}).encode()
    directory = skipped_frame(DIRECTORY, zstandard.compress(names))
    table = [(len(data), size, check) for data, size, check in frames] + [(len(directory), 0, 0)]
    footer = struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE)
    return b"".join([*(data for data, _, _ in frames), directory,
                     skipped_frame(SEEK_TABLE, np.array(table, "<u4").tobytes() + footer)])


class TokenFile:
    """Reads single documents of an open file; keys and counts list what it holds, in order."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-9, os.SEEK_END)
        n, flags, magic = struct.unpack("<IBI", file.read(9))
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE):
            raise ValueError("not a token file: it has no seek table with checksums")
        file.seek(-9 - 12 * n, os.SEEK_END)
        self.table = np.frombuffer(file.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        file.seek(int(self.starts[-1]) + 8)
        names = json.loads(zstandard.decompress(file.read(int(self.table[-1, 0]) - 8)))
        self.place, self.keys, self.counts = names["place"], names["keys"], names["counts"]
        used = -(-np.array(self.counts, np.int64) // FRAME_IDS)
        self.first = np.cumsum(used) - used
        self.used = used

    def ids(self, number: int) -> bytes:
        """The token ids of the document at that position; only its own frames are read and decompressed."""
        out = []
        for frame in range(self.first[number], self.first[number] + self.used[number]):
            self.file.seek(int(self.starts[frame]))
            data = zstandard.decompress(self.file.read(int(self.table[frame, 0])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table[frame, 2]:
                raise ValueError(f"frame {frame} of document {self.keys[number]} is damaged")
            out.append(data)
        return b"".join(out)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, key: str = "doc_id",
                      text: str = "text", file_bytes: int = 32 << 20) -> None:
    """Encode texts and write them to a new folder in ascending order of key (an integer or a string).

    tokenizer is the path of a tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR. end_id
    ends every document; null text is empty. A null key stands first, equal keys stand by their texts. Other columns
    are not written. A file is closed once it holds file_bytes. The texts are sorted over all tasks, and Spark
    commits the files, so a task that is repeated leaves none twice.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = byte_tokenizer(tokenizer).encode, zstandard.ZstdCompressor().compress
        written = size = 0
        keys, counts, frames = [], [], []

        def close() -> pa.RecordBatch:
            whole = pack_file((TaskContext.get().partitionId(), written), keys, counts, frames)
            return pa.RecordBatch.from_pydict({"file": pa.array([whole[:-4]], pa.binary())})
        for batch in batches:
            for name, value in zip(batch.column("key"), batch.column("text")):
                ids = encode(value.as_py() or "") + end
                keys.append(name.as_py())
                counts.append(len(ids) // 4)
                for start in range(0, len(ids), 4 * FRAME_IDS):
                    part = ids[start:start + 4 * FRAME_IDS]
                    frames.append((compress(part), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
                    size += len(frames[-1][0])
                if size >= file_bytes:
                    yield close()
                    written, size = written + 1, 0
                    keys, counts, frames = [], [], []
        if keys:
            yield close()
    ordered = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key", "text")
    # Each row is a file but for its last four bytes, which Spark's text writer adds as the end of the only line.
    ordered.mapInArrow(run, "file binary").select(F.col("file").cast("string")).write \
        .option("maxRecordsPerFile", 1).option("compression", "none").option("encoding", "ISO-8859-1") \
        .option("lineSep", struct.pack("<I", SEEKABLE).decode("latin-1")).text(folder)


def read_token_files(spark: SparkSession, folder: str, key_type: str = "long",
                     only: Collection | None = None) -> DataFrame:
    """(key, file, start, ids) of every document in a folder, or of those whose keys are in ``only``.

    file ascends with the keys; start counts the ids before the document in its file; ids are bytes, four an id.
    Other documents are not decompressed.
    """
    schema = StructType().add("key", key_type).add("file", LongType()).add("start", LongType()).add("ids", BinaryType())
    arrow = to_arrow_schema(schema)
    wanted = None if only is None else frozenset(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                place = (file.place[0] << 32) + file.place[1]
                starts = np.cumsum(file.counts) - file.counts
                rows, size = [], 0
                for i, key in enumerate(file.keys):
                    if wanted is None or key in wanted:
                        rows.append({"key": key, "file": place, "start": int(starts[i]), "ids": file.ids(i)})
                        size += 4 * file.counts[i]
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)


def file_offsets(documents: DataFrame, size: str) -> DataFrame:
    """(file, before): the sum of ``size`` over all files before each; one row a file is sorted, no document."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return documents.groupBy("file").agg(F.sum(size).alias("_size")) \
        .select("file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("before"))
