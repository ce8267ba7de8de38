"""Turn raw documents into token ids: language, near duplicates, secrets, source mix, encoding.

Each stage takes the documents that the stage before kept, as ``(spark, docs, folder)``,
and returns a frame that is stored before the next stage reads it.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta.llm import byte_bpe, language_id, mixing, near_duplicates, secrets
from redacta.llm.common import small_side, stored
from redacta.llm.queries import tokenizer_file
from redacta.sources.tables import load

#: Below this likeness to the nearest profile, a text is in no known language.
LEAST_LIKENESS = 0.1


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts like no known language; fill in missing languages."""
    profiles = language_id.fit_profiles(docs)
    found = docs.withColumn("_found", language_id.language_of(F.col("text"), profiles))
    return found.where((F.col("_found.lang_pred") != language_id.UNDETERMINED) & (F.col("_found.score") >= LEAST_LIKENESS)).withColumn(
        "lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = stored(near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "dropped")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return secrets.masked(docs, secrets.find_secrets(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight 3, 1, 2 in turn, 150% of all words together; a document may come twice."""
    return mixing.mixed(docs, [3, 1, 2], share=1.5)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text, with the text that its ids give back."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_decoded=True).withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("known_language", known_language),
    ("one_per_group", one_per_group),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
