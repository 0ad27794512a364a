"""Token files: exact round trips, access to single documents, damage, odd rows."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from devicelens.llm import jobs, token_files

SHAPE = "doc_id long, text string, key string"
ROWS = [(5, "It's a test,  isn't it?\n\n \tYes.\xa0Été 12½ <|endoftext|>", "k"), (3, None, None), (None, "", "k"),
        (9, "漢字 и 😀 \x1c\x85x", "k"), (9, "b" * 300_000 + " " * 5_000, "k"), (-4, "twice", "k"), (-4, "twice", "k"),
        *((i, f"word{i} " * i, "k") for i in range(10, 60))]


def encoder():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


def test_round_trip_in_order(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(spark.createDataFrame(ROWS, SHAPE).repartition(5), folder, file_bytes=100)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, folder).select("file", "start", "key", "ids").collect())
    encode = encoder()
    want = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r[2], bytes(r[3])) for r in got] == [(r[0], encode(r[1])) for r in want]
    assert len({r[0] for r in got}) > 5
    some = token_files.read_token_files(spark, folder, only=[9, 12]).collect()
    assert sorted(r["key"] for r in some) == [9, 9, 12]


def test_files_are_plain_zstandard_and_damage_is_found(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 3)  # long documents span frames
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (1, 3, 7)]
    frames = [(zstandard.compress(part), len(part), token_files.xxhash.xxh64_intdigest(part) & 0xFFFFFFFF)
              for data in ids for part in (data[i:i + 12] for i in range(0, len(data), 12))]
    whole = token_files.pack_file((0, 0), ["a", None, "c"], [1, 3, 7], frames)
    with zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True) as plain:
        assert plain.read() == b"".join(ids)
    file = token_files.TokenFile(token_files.pa.BufferReader(whole))
    assert [file.ids(i) for i in (2, 0, 1)] == [ids[2], ids[0], ids[1]] and file.keys == ["a", None, "c"]
    file.table[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        file.ids(0)
    assert file.ids(1) == ids[1]


def test_empty_table(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(spark.createDataFrame([], SHAPE), folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_job_counts_all_ids_before_a_document(spark, scratch_dir):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = [r for r in ROWS if r[0] not in (9, -4)]
    spark.createDataFrame(rows, SHAPE).repartition(3).write.parquet(f"{root}/documents.parquet")
    encode, start, want = encoder(), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = encode(text)
        want.append((key, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    got = jobs.written_tokens(spark, root)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[1]) == want
