"""Named queries: each applies one corpus operator to its whole table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace
from redacta.llm import byte_bpe, embedding_duplicates, language_id, licenses, mixing, near_duplicates, sanitise, secrets, token_files, warc, whitening
from redacta.llm.common import stored
from redacta.sources.tables import load


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files, read them back, and say where each document lies."""
    path = workspace.new_run_dir(spark, "tokens")
    token_files.write_token_files(load(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = stored(token_files.read_token_files(spark, path).select(
        "shard", "position", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-documents")
    return token_files.with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.encode(load(spark, folder, "documents"), ranks, with_decoded=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of the fit."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.fit_profiles(docs.where(~held_out))
    return language_id.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80% of their two-word shingles, as components."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), shingle_words=2, percent=80)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes in which sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mixing.mix(load(spark, folder, "documents"), [3, 1, 2], share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in the documents, with the forest's score; the secrets themselves are not repeated."""
    return secrets.find_secrets(load(spark, folder, "documents")).drop("text_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data, and terms that disclose it, stand in the documents."""
    found = sanitise.personal_data(load(spark, folder, "documents"))
    return found.select("doc_id", *sanitise.counts(F.col("base")), F.sha2(sanitise.span_text(F.col("base")), 256).alias("base_sha256"),
                        sanitise.span_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list the captures in the order of the merged index."""
    path = workspace.new_run_dir(spark, "warc")
    warc.write_warc(load(spark, folder, "pages"), path)
    return warc.capture_index(stored(warc.capture_runs(spark, path), "captures")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time", "part", "place")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as links and components."""
    return embedding_duplicates.near_duplicate_vectors(load(spark, folder, "embeddings"), least=0.98)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where phrases that name one by themselves stand."""
    return licenses.summary(licenses.license_places(load(spark, folder, "documents")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 main components, each scaled to variance 1."""
    return whitening.whitened(load(spark, folder, "embeddings"))
