"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three
characters by rank.  A text gets the language whose profile is nearest by
out-of-place distance: the sum, over the text's own most frequent n-grams, of
how far each stands from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redacta.llm import codepoints
from redacta.llm.byte_bpe import text_groups
from redacta.llm.common import bound_text_batches

PROFILE = 300
#: Texts of each language that a profile is fitted on, about; chosen by a hash of the row's id.
FITTED_TEXTS = 5000
UNDETERMINED = "und"


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of the lower-cased letters; other signs act as one space."""
    points = codepoints.code_points((text or "").lower())
    letter = codepoints.classes()[points] == codepoints.LETTER
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    line = np.concatenate([[32], np.where(letter, points, 32)[keep], [32]]).astype(np.int64)
    two = line[:-1] << 21 | line[1:]
    three = two[:-1] << 21 | line[2:]
    return np.unique(np.concatenate([line[line != 32], two, three]), return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes in order of rank; ties by code."""
    if len(counts) > PROFILE:
        least = -np.partition(-counts, PROFILE - 1)[PROFILE - 1]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


def fit_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 fitted_texts: int = FITTED_TEXTS) -> dict[str, np.ndarray]:
    """Profile per non-null language, from about ``fitted_texts`` texts of each.

    Texts are chosen by a hash of their id, so reruns agree.  Languages whose
    texts have no letter get no profile.  The profiles have a fixed size and come to
    the driver.
    """
    bound_text_batches(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
                        ).where("lang is not null and text is not null")
    share = {r["lang"]: fitted_texts / r["n"] for r in named.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return {}
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    chosen = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for group in text_groups(own):  # bounds the memory of a batch of long texts
                    codes, counts = gram_counts(" ".join(group))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()),
                                                      "gram": pa.array(codes, pa.int64()), "n": pa.array(counts, pa.int64())})

    totals = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE).collect()
    grams: dict[str, list[tuple[int, int]]] = {}
    for r in rows:
        grams.setdefault(r["lang"], []).append((r["rank"], r["gram"]))
    return {lang: np.array([g for _, g in sorted(own)]) for lang, own in sorted(grams.items())}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct(lang_pred, score)`` of each text, from the text alone.

    ``score`` is 1 for a text whose n-grams all hold their profile's ranks and 0 for
    one that shares none.  Texts that are null or without letters get ``und`` and
    0, as does every text when there are no profiles.  Equally near languages
    go to the first by name.
    """
    names = list(profiles)
    sorted_grams = {name: np.sort(p) for name, p in profiles.items()}
    ranks = {name: np.argsort(p) for name, p in profiles.items()}

    def predict(text: str | None) -> tuple[str, float]:
        own = _ranked(*gram_counts(text))
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        distances = []
        for name in names:
            at = np.searchsorted(sorted_grams[name], own).clip(max=len(sorted_grams[name]) - 1)
            apart = np.abs(ranks[name][at] - np.arange(len(own)))
            distances.append(int(np.where(sorted_grams[name][at] == own, apart, PROFILE).sum()))
        best = int(np.argmin(distances))
        return names[best], 1 - distances[best] / (PROFILE * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    # Otherwise a filter on the result makes Spark predict every text twice, in two workers for each task.
    return run.asNondeterministic()(text.cast("string"))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` per row, as ``language_of`` tells them."""
    return docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), profiles).alias("found")).select("doc_id", "found.*")
