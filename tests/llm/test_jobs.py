"""Every corpus job, and the whole preparation, on small tables with nulls, repeated rows and made-up documents."""

from __future__ import annotations

import uuid
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from devicelens.llm import jobs

from conftest import data_root

DOCUMENT_JOBS = {
    jobs.toxicity_scores: ["doc_id", "held_out", "score", "predicted"],
    jobs.secret_spans: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    jobs.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    jobs.source_mix: ["doc_id", "size", "source_size", "target", "taken"],
    jobs.document_duplicates: ["doc_id", "fingerprint", "component_id"],
}


@pytest.fixture(scope="module")
def root(spark, scratch_dir):
    """The smallest tables, with odd rows added to the documents."""
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    for name in ("documents", "labels", "embeddings", "pages"):
        table = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet")
        if name == "documents":
            odd = [(-1, None, None, None, None), (-2, "", "en", "odd", 0), (-3, " \n", None, "odd", 2), (-4, "x " * 50_000, None, None, 100_000),
                   (-5, "twice the same text, word for word", "en", "odd", 34), (-6, "twice the same text, word for word", "en", "odd", 34)]
            table = table.unionByName(spark.createDataFrame(odd, table.schema))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_jobs_return_every_document(spark, root, job):
    rows = job(spark, root)
    assert rows.columns == DOCUMENT_JOBS[job]
    ids = [r["doc_id"] for r in jobs.read(spark, root, "documents").collect()]
    assert sorted(r["doc_id"] for r in rows.collect()) == sorted(ids)


def test_folds_follow_the_checksum(spark, root):
    held_out = {r["doc_id"]: r["held_out"] for r in jobs.toxicity_scores(spark, root).collect()}
    assert all(out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, out in held_out.items())


def test_packed_documents_cover_all_ids(spark, root):
    pieces = jobs.packed_documents(spark, root)
    sums = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert sums.where("n != all").isEmpty() and sums.count() == jobs.read(spark, root, "documents").count()
    overlap = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert overlap.where("n != end or n > 4096").isEmpty()


def test_vector_and_page_jobs(spark, root):
    vectors = jobs.read(spark, root, "embeddings")
    groups = jobs.vector_duplicates(spark, root).collect()
    assert len(groups) == vectors.count() and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in groups)
    near = jobs.vector_neighbours(spark, root).collect()
    assert {r["rank"] for r in near} == {1, 2, 3, 4, 5} and all(r["query_id"] % 50 == 0 and r["vec_id"] != r["query_id"] for r in near)
    pages = jobs.page_texts(spark, root).collect()
    assert len(pages) == jobs.read(spark, root, "pages").count() and all(r["n_chars"] == len(r["text"]) for r in pages)
    assert jobs.license_scan(spark, root).count() == jobs.read(spark, root, "documents").count()


def test_the_whole_preparation(spark, root):
    docs, kept = jobs.read(spark, root, "documents"), {}
    current = docs
    for name, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, root).checkpoint()
        kept[name] = current
        if name != "packing":
            assert current.columns == docs.columns
    ids = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert len({-5, -6} & ids["near_duplicates"]) == 1 and {-5, -6} <= ids["toxicity"]
    assert ids["secrets"] == ids["near_duplicates"] and ids["packing"] == ids["mixing"] <= ids["secrets"]
    assert len(ids["toxicity"]) > 0.8 * docs.count()
