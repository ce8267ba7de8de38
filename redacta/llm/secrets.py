"""Secrets in text, with a random forest that removes false findings.

Candidates are keys of issued formats, all values assigned to a keyword such as
``password``, and other long tokens that hold a digit.  Each is described by its length,
its character transitions (how unlike the corpus' own words they are), the share
of it covered by common words, what its path and source look like, and the words
before it.  A forest trained on labelled findings then tells secrets from
identifiers, numbers and links.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import BROADCAST_ROWS, bound_text_batches, stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.@-]{8,}={0,2}")
DIGIT = re.compile("[0-9]")
NAMES = r"(?:pass(?:word|wd|phrase)?|pwd|(?:api|access|secret|private|auth)[_-]?key|secret|token|credentials?|auth(?:orization)?|bearer|private)"
KEYWORDS = re.compile(rf"(?i){NAMES}\W*$")
#: A value in quotes, or up to the next white space.
ASSIGNED = re.compile(rf"""(?i){NAMES}["']?\s*(?:=>|:=|[=:])\s*(?:(?:bearer|basic)\s+)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']\S*))""")
HARMLESS = re.compile(r"(?i)\b(?:example|sample|dummy|test|placeholder|fixture|checksum|commit|version|isbn)\b")
#: Formats whose issuers fix them: a token of such a form is a secret wherever it stands.
ISSUED = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])")
FEATURES = ["length", "digits", "uppers", "changes", "surprise", "coverage", "path", "source", "keyword", "assigned", "harmless", "word", "letters", "spaces", "quoted"]
#: Labelled findings that train the forest, at most about.
TRAINING_FINDINGS = 20_000
COMMON_WORDS = 3_000
MASK = "[SECRET]"


def word_statistics(docs: DataFrame, text_col: str) -> tuple[frozenset[str], dict[str, float]]:
    """The ``COMMON_WORDS`` commonest words of all texts, and the surprise (in bits) of each character transition inside them."""
    words = (docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("w"))
             .where("length(w) between 3 and 40").groupBy("w").count().where("count > 1").orderBy(F.desc("count"), "w").limit(COMMON_WORDS).collect())
    pairs: Counter[str] = Counter()
    for r in words:
        for a, b in zip(r["w"], r["w"][1:]):
            pairs[a + b] += r["count"]
    total = sum(pairs.values())
    return frozenset(r["w"] for r in words), {p: -math.log2(n / total) for p, n in pairs.items()}


def candidate_spans(text: str) -> list[tuple[int, int, bool]]:
    """``start, end, issued`` of all candidates, in order and without overlap."""
    known = [(*m.span(), True) for m in ISSUED.finditer(text)]
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # what ends a sentence or a bracket is not part of a bare value
            end = start + len(text[start:end].rstrip(".,;:)]}>\"'"))
        if end > start:
            known.append((start, end, False))
    spans: list[tuple[int, int, bool]] = []
    for start, end, issued in sorted(known):
        if spans and start < spans[-1][1]:
            first, last, before = spans.pop()
            start, end, issued = first, max(end, last), issued or before
        spans.append((start, end, issued))
    ends, rest = [end for _, end, _ in spans], []
    for m in CANDIDATE.finditer(text):
        if not DIGIT.search(text, *m.span()):
            continue
        at, i = m.start(), bisect_right(ends, m.start())
        while i < len(spans) and spans[i][0] < m.end():
            rest.append((at, spans[i][0], False))
            at, i = spans[i][1], i + 1
        rest.append((at, m.end(), False))
    return sorted(spans + [s for s in rest if s[1] - s[0] >= 8])


def describe(text: str, start: int, end: int, source: str, common: frozenset[str], surprise: dict[str, float]) -> list[float]:
    """The features of the candidate ``text[start:end]``, in the order of ``FEATURES``."""
    token, before = text[start:end], text[max(0, start - 40):start]
    low = token.lower()
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in token]
    covered = [False] * len(token)
    for size in range(min(12, len(low)), 2, -1):
        for i in range(len(low) - size + 1):
            if low[i:i + size] in common:
                covered[i:i + size] = [True] * size
    size = len(token)
    return [float(size), kinds.count("d") / size, kinds.count("u") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            sum(surprise.get(a + b, 20.0) for a, b in zip(low, low[1:])) / size,
            sum(covered) / size, float(token.count("/") + token.count(".") + token.count("@")),
            float(bool(HARMLESS.search(source))), float(bool(KEYWORDS.search(before))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(bool(HARMLESS.search(before))), float(low in common),
            sum(c.isalpha() for c in token) / size, float(len(token.split()) - 1), float(before[-1:] in ("'", '"'))]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str | None = "source") -> DataFrame:
    """``doc_id, text_key, start, end, issued`` and the features of every candidate.

    Positions count code points, the end is exclusive.  ``text_key`` hashes the text, so
    that findings stay apart when an id repeats.
    """
    bound_text_batches(docs.sparkSession)
    common, surprise = word_statistics(docs, text_col)
    fields = [("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("issued", pa.bool_()),
              *((f, pa.float64()) for f in FEATURES)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, key, text, source in zip(*(c.to_pylist() for c in batch.columns)):
                for start, end, issued in candidate_spans(text):
                    rows.append((name, key, start, end, issued, *describe(text, start, end, source, common, surprise)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])

    text = F.col(text_col).cast("string")
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")) if source_col else F.lit("")
    kinds = {pa.int64(): "bigint", pa.bool_(): "boolean", pa.float64(): "double"}
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"),
                       source.alias("source")).where("text is not null").mapInArrow(find, ", ".join(f"`{n}` {kinds[t]}" for n, t in fields))


def label_by_form(found: DataFrame) -> DataFrame:
    """Label clear cases: issued formats, random tokens after a keyword and long values assigned to one are secrets;
    phrases and single words of prose are not, nor are numbers, addresses, links and tokens made of common words without a keyword."""
    random = "changes > 0.15 and coverage < 0.5 and length >= 12"
    return found.withColumn("label", F.expr(f"""case when issued then 1.0
        when word = 1 or spaces >= 2 or (letters = 1 and uppers < 0.2 and quoted = 0 and length < 12) then 0.0
        when keyword = 1 and harmless = 0 and (({random}) or (assigned = 1 and length >= 8)) then 1.0
        when keyword = 0 and (digits > 0.6 or path > 0 or coverage >= 0.5 or length < 12) then 0.0 end"""))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str | None = "source",
                 labelled: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """``doc_id, text_key, start, end, score`` of every secret found in the whole texts.

    ``labelled`` gives reviewed findings (the columns of ``candidates`` and ``label``, 1.0
    or 0.0); without it, clear cases among the candidates are labelled by their form, and the harmless ones stay so.  At most about
    ``TRAINING_FINDINGS`` of them, chosen by hash, train the forest.  When all labels agree there is
    nothing to learn and they decide alone.  Null and empty texts hold no secrets.
    """
    found = stored(candidates(docs, id_col, text_col, source_col), "candidates")
    found = label_by_form(found) if labelled is None else found.withColumn("label", F.lit(None).cast("double"))
    known = found if labelled is None else labelled
    known = known.where("label is not null")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    columns = ["doc_id", "text_key", "start", "end"]
    if len(counts) < 2:
        only = float(max(counts, default=0.0))
        return found.select(*columns, F.when(F.col("issued"), 1.0).when(F.col("label") == 0, 0.0).otherwise(only).alias("score")).where(F.col("score") >= least_score)
    share = F.when(F.col("label") == 1, TRAINING_FINDINGS / 2 / counts[1.0]).otherwise(TRAINING_FINDINGS / 2 / counts[0.0])
    sample = known.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) < share * (1 << 20))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = stored(vector.transform(sample.coalesce(1).sortWithinPartitions(*columns)).select("features", "label"), "findings")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5, featuresCol="features", labelCol="label").fit(train)
    scored = forest.transform(vector.transform(found)).select(
        *columns, F.when(F.col("issued"), 1.0).when(F.col("label") == 0, 0.0).otherwise(vector_to_array("probability")[1]).alias("score"))
    return scored.where(F.col("score") >= least_score)


def masked(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found secret replaced by ``[SECRET]``; all rows and columns stay."""
    spans = stored(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "start", "end").distinct(), "spans")
    lists = stored(spans.groupBy("_id", "_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")), "spans")
    text = F.col(text_col)
    cuts = F.concat(F.array(F.lit(0).cast("bigint")), F.flatten(F.transform("_spans", lambda s: F.array(s["start"], s["end"]))),
                    F.array(F.length(text).cast("bigint")))
    kept = F.transform(F.sequence(F.lit(0), F.size("_spans")), lambda i: F.substring(
        text, (F.element_at(cuts, 2 * i + 1) + 1).cast("int"), (F.element_at(cuts, 2 * i + 2) - F.element_at(cuts, 2 * i + 1)).cast("int")))
    joined = docs.withColumn("_text_key", F.xxhash64(text)).join(
        F.broadcast(lists) if spans.count() <= BROADCAST_ROWS else lists, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(F.array_join(kept, MASK))).select(*docs.columns)
