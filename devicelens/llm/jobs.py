"""Jobs that apply the corpus operators to stored tables; root is the folder that holds them as Parquet."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from devicelens.llm import (conversation_repair, embedding_dedup, html_extract, language_id, licenses, merkle, mixing,
                            nearest_neighbours, packing, secrets, simhash, token_files, toxicity)
from devicelens.llm.common import cut
from devicelens.session import checkpoint_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text; ids that are null lie in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(docs.where(~held_out), read(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document; its source and language stand for the directories it lies in."""
    docs = read(spark, root, "documents")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.col("doc_id"))
    return licenses.scan_licenses(docs.select("doc_id", path.alias("path"), "text"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and digest of the rules' spans, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    span = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.col("rules_sha256").alias("base_sha256"), F.array_join(span, ",").alias("spans"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return embedding_dedup.near_duplicate_vectors(read(spark, root, "embeddings").select("vec_id", "embedding")) \
        .select("vec_id", "n_links", "component_id", "kept")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of 4,096."""
    pieces = packing.pack_documents(read(spark, root, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.words_taken(docs).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract_main_text(read(spark, root, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    found = simhash.near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def written_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, in ascending order of id, and describe what the files hold."""
    folder = posixpath.join(checkpoint_root(spark), f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(read(spark, root, "documents"), folder)
    found = cut(token_files.read_token_files(spark, folder).select(
        "file", F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")))
    return found.join(token_files.file_offsets(found, "n_tokens"), "file") \
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def conversation_audit(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation."""
    audits = cut(conversation_repair.audit_conversations(conversations))
    return audits.join(conversation_repair.repaired_digests(conversations, audits), "conv_id")


def verified_manifest(documents: DataFrame) -> DataFrame:
    """The manifest of documents, and whether the text in the column ``received`` still agrees with it."""
    head = ["doc_id", "source", "lang", "n_chars"]
    documents = documents.select(*head, "text", merkle.row_digest(*head, "received").alias("received"))
    found = merkle.build_manifest(documents, [*head, "text"], "doc_id", "source", keep=["received"])
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"),
                        merkle.folded_root("received", "proof").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
