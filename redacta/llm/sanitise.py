"""Personal data in text, and terms that give its owners away.

Addresses, card and phone numbers are found by pattern.  Each value found is a
protected entity.  Across the corpus, the terms in the documents of an entity are counted: a term that
hardly occurs without the entity discloses it.  With p(e) the share of documents that hold entity e and
p(e|t) that among documents with term t, the disclosed share of the entity's information is
PMI(e;t) / IC(e) = 1 - log p(e|t) / log p(e).  Terms above the threshold are protected too.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import BROADCAST_ROWS, stored

#: Kinds in the order that breaks ties between spans with one start.  The possessive quantifiers and
#: look-behinds keep matching linear on long runs and change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, pattern: Column, kind: str) -> Column:
    """Valid matches as ``array<struct<start, kind, end>>``: code points, end exclusive, ``kind`` by number.

    Splitting the text by the same pattern gives the stretches between matches, and so the positions.
    """
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    kinds = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def add(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.array(F.struct(begin.alias("start"), kinds.alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(_valid(kind, pair["match"]), F.concat(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    pairs = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.when(F.exists(matches, lambda m: _valid(kind, m)), F.aggregate(pairs, start, add, lambda acc: acc["out"])).otherwise(none)


def find_entities(text: Column) -> Column:
    """All valid addresses and numbers of the text, by start and kind."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = [F.when(F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]"), spans_of(text, F.lit(p), kind)).otherwise(none)
             for kind, p in PATTERNS.items()]
    return F.sort_array(F.concat(*spans))


def _terms(text: str) -> Column:
    """The distinct words of a text, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda t: t != "")


def disclosing_terms(found: DataFrame, threshold: float, least_contexts: int) -> DataFrame:
    """``entity, term`` of terms that disclose at least ``threshold`` of an entity's information.

    Only terms that stand beside the entity in ``least_contexts`` different texts are evidence.

    ``found`` (stored) has a row per document: ``row``, a hash of its text, its ``entities``, and ``rest``, the text without them.
    Equal texts count as one context, so that copies of one document are no evidence.
    """
    rows = found.count()
    texts = found.where(F.size("entities") > 0).groupBy("row").agg(
        F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("rest").alias("rest"))
    each = texts.select("row", "copies", F.explode("entities").alias("entity"))
    # Only entities in several texts can have evidence.
    entities = stored(each.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count("*").alias("contexts")).where(
        (F.col("contexts") >= least_contexts) & (F.col("with_entity") < rows)).drop("contexts"), "repeated")
    held = each.join(F.broadcast(entities) if entities.count() <= BROADCAST_ROWS // 10 else entities, "entity", "left_semi").groupBy("row").agg(
        F.collect_list("entity").alias("held"))
    words = stored(texts.join(held, "row").select("copies", "held", _terms("rest").alias("terms")), "words")
    # A term is in at least the documents that have it beside any entity; this alone rules out common words.
    beside_any = words.select("copies", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("copies").alias("with_term"))
    together = (words.select("copies", "terms", F.explode("held").alias("entity")).select("entity", "copies", F.explode("terms").alias("term"))
                .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("copies").alias("both"))
                .where(F.col("contexts") >= least_contexts).join(entities, "entity"))
    disclosed = 1 - F.log(F.col("both") / F.col("with_term")) / F.log(F.col("with_entity") / F.lit(rows))
    likely = stored(together.join(beside_any, "term").where(disclosed >= threshold).drop("with_term"), "likely")
    if likely.isEmpty():
        return likely.select("entity", "term")
    terms = stored(likely.select("term").distinct(), "terms")
    small = terms.count() <= BROADCAST_ROWS // 10
    documents = found.select(F.explode(_terms("rest")).alias("term")).join(
        F.broadcast(terms) if small else terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    return likely.join(documents, "term").where(disclosed >= threshold).select("entity", "term")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9,
                  least_contexts: int = 3) -> DataFrame:
    """``doc_id, base, spans`` per row: the entities found by pattern, and all protected spans.

    Terms are protected that disclose at least ``threshold`` of an entity's information; in fewer than
    ``least_contexts`` different texts, standing together is taken for chance.

    Spans are ``struct<start, kind, end>`` in order.  A null text counts as empty.  Ids may be null or repeat;
    every row is scanned by itself.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        F.xxhash64(F.col(text_col).cast("string")).alias("row"))
    names = F.array_distinct(F.transform("base", lambda s: F.lower(F.substring("text", s["start"] + 1, s["end"] - s["start"]))))
    marks = r"\[(?:" + "|".join(k.upper() for k in PATTERNS) + r")\]"
    rest = F.when(F.size("base") > 0, F.regexp_replace(sanitised(F.col("text"), F.col("base")), marks, " ")).otherwise(F.col("text"))
    found = stored(texts.withColumn("base", find_entities(F.col("text"))).select(
        "doc_id", "row", "base", names.alias("entities"), rest.alias("rest")), "entities")
    terms = stored(disclosing_terms(found, threshold, least_contexts), "disclosing")
    if terms.isEmpty():
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    per_row = stored(found.select("row", F.explode("entities").alias("entity")).distinct().join(terms, "entity").groupBy("row").agg(
        F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})")).alias("pattern")), "patterns")
    more = texts.join(F.broadcast(per_row) if per_row.count() <= BROADCAST_ROWS // 10 else per_row, "row").select(
        "row", spans_of(F.col("text"), F.col("pattern"), "term").alias("more")).dropDuplicates(["row"])
    return found.join(stored(more, "terms"), "row", "left").select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.sort_array(F.concat("base", "more"))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as ``[EMAIL]``; of overlapping spans the first stays."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    parts = F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                                       F.element_at(names, s["kind"] + 1)).alias("out"))))
    return F.concat(parts["out"], F.substring(text, parts["at"] + 1, F.length(text)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def counts(spans: Column) -> list[Column]:
    """``n_email, n_ip, n_card, n_phone``."""
    def of_kind(number: int) -> Column:
        # Spark gives a function of two parameters the position too, so the number must not be one.
        return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("bigint")

    return [of_kind(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
