"""Document fingerprints as invertible Bloom lookup sketches of paragraphs.

A text is cut into lines, and long lines into stretches; each distinct piece has
a 48-bit digest.  A sketch is a table of cells, and each digest falls into three of
them; a cell holds how many digests it has and their exclusive or.  Two sketches
subtract cell by cell, which cancels common pieces.  Cells left with one digest give it
away, and removing it frees others (peeling), until the differing pieces are known.
If peeling gets stuck, the pair is compared again with a sketch eight times as large.

Everything runs as DataFrame expressions; a document's cells are grouped where the
document already lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import small_side, stored

#: Cells of the stored fingerprint, a third for each of a digest's three places.
CELLS, GROWTH, ROUNDS = 48, 8, 18
PIECE = r"[^\n]{1,64}\n?|\n"


def piece_digests(text: Column) -> Column:
    """Distinct 48-bit digests of the text's pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)),
                                        lambda p: F.shiftrightunsigned(F.xxhash64(p), 16)))


def _cells(keys: DataFrame, cells: int) -> DataFrame:
    """Sketch cells of signed digests: ``keys`` has ``row, side, sign, key``."""
    place = F.explode(F.array(*[F.lit(i) for i in range(3)]))
    return (keys.select("*", place.alias("i")).select("row", "side", _cell(F.col("key"), F.col("i"), cells).alias("cell"), "sign", "key")
            .groupBy("row", "side", "cell").agg(F.sum("sign").alias("n"), F.expr("bit_xor(key)").alias("key")))


def _cell(key: Column, place: Column, cells: int) -> Column:
    return (place * (cells // 3) + F.pmod(F.xxhash64(key, place, F.lit(cells)), F.lit(cells // 3))).cast("int")


def _guarded(digest: Column) -> Column:
    """The digest with 16 check bits, which a mixture of several digests does not satisfy."""
    return F.shiftleft(digest, 16).bitwiseOR(F.shiftrightunsigned(F.xxhash64(digest, F.lit(3)), 48))


def difference(pairs: DataFrame, cells: int) -> DataFrame:
    """``row, side, stuck, n_different`` of pairs given by ``row, side, own, other`` (digest arrays).

    Sketches of ``cells`` cells are subtracted and peeled.  Each round empties the pure
    cells of one third of the table, where every digest has one place only.
    """
    signed = pairs.repartition("row").select("row", "side", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("own").alias("keys")), F.struct(F.lit(-1).alias("sign"), F.col("other").alias("keys")))).alias("s")).select(
        "row", "side", "s.sign", F.explode("s.keys").alias("key")).withColumn("key", _guarded(F.col("key")))
    state = _cells(signed, cells).where("n != 0 or key != 0")
    third = cells // 3
    for step in range(ROUNDS):
        place = step % 3
        own = F.struct("cell", "n", "key")
        pure = (F.abs("n") == 1) & F.col("cell").between(place * third, (place + 1) * third - 1) & (
            F.col("key") == _guarded(F.shiftrightunsigned("key", 16)))
        removed = [F.struct(_cell(F.col("key"), F.lit(i), cells).alias("cell"), (-F.col("n")).alias("n"), F.col("key").alias("key")) for i in range(3)]
        tally = F.struct(F.lit(-1).alias("cell"), F.lit(1).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("key"))
        state = (state.select("row", "side", F.explode(F.when(pure, F.array(own, tally, *removed)).otherwise(F.array(own))).alias("c"))
                 .groupBy("row", "side", "c.cell").agg(F.sum("c.n").alias("n"), F.expr("bit_xor(c.key)").alias("key"))
                 .where("n != 0 or key != 0"))
    return state.groupBy("row", "side").agg(F.max(F.col("cell") >= 0).alias("stuck"),
                                            F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(0)).alias("n_different"))


def likeness(pairs: DataFrame) -> DataFrame:
    """``row, side, likeness``: 1 - differing pieces / pieces of both, from ever larger sketches where needed.

    ``pairs`` (stored) has ``row, side, own, other``.  Two texts without pieces are alike.
    """
    sizes = pairs.select("row", "side", (F.size("own") + F.size("other")).alias("pieces"))
    todo, cells, done = pairs, CELLS, None
    while True:
        found = stored(difference(todo, cells), "differences")
        done = found.where("not stuck") if done is None else done.unionByName(found.where("not stuck"))
        stuck = found.where("stuck").select("row", "side")
        if stuck.isEmpty():
            break
        todo = pairs.join(small_side(stuck), ["row", "side"])
        cells *= GROWTH
    return sizes.join(done, ["row", "side"], "left").select("row", "side", F.when(F.col("pieces") == 0, 1.0).otherwise(
        1 - F.coalesce("n_different", F.lit(0)) / F.col("pieces")).alias("likeness"))


def fingerprint(sketches: DataFrame) -> DataFrame:
    """``row, side, fingerprint``: the filled cells of each side's sketch as text, from ``row, side, keys``."""
    keys = sketches.select("row", "side", F.lit(1).alias("sign"), F.explode("keys").alias("key")).withColumn("key", _guarded(F.col("key")))
    cells = _cells(keys, CELLS).groupBy("row", "side").agg(F.sort_array(F.collect_list(F.struct("cell", "n", "key"))).alias("c"))
    return cells.select("row", "side", F.array_join(F.transform("c", lambda c: F.concat_ws(
        ".", F.hex(c["cell"].cast("bigint")), F.hex(c["n"]), F.hex(c["key"]))), " ").alias("fingerprint"))


def compare_versions(texts: DataFrame, versions: Sequence[str], printed: Sequence[str] | None = None, keep: Sequence[str] = (),
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its other versions, and how alike they are.

    ``versions`` names the columns that hold them.  Returns ``doc_id``, the columns in ``keep``, ``fingerprint``,
    ``<version>_fingerprint`` for those in ``printed`` (default: all) and ``near_<version>`` from 0 to 1 for each.
    A null text counts as empty; its fingerprint is the empty string.  Rows with equal ids stay apart.
    """
    printed = list(versions if printed is None else printed)

    def pieces(name: str) -> Column:
        return piece_digests(F.coalesce(F.col(name).cast("string"), F.lit("")))

    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), F.struct(F.col(id_col).cast("bigint").alias("doc_id"), *keep).alias("kept"),
                               F.struct(pieces(text_col).alias("own"), *[pieces(v).alias(v) for v in versions]).alias("pieces")), "pieces")

    def sides(*columns: list[Column]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("side"), *c) for i, c in enumerate(columns)]))

    def side(name: str, i: int) -> Column:
        return F.max(F.when(F.col("side") == i, F.col(name)))

    alike = likeness(rows.select("row", sides(*[
        [F.col("pieces.own").alias("own"), F.col("pieces")[v].alias("other")] for v in versions]).alias("p")).select("row", "p.*"))
    prints = fingerprint(rows.repartition("row").select("row", sides(*[
        [F.col("pieces")[v].alias("keys")] for v in ["own", *printed]]).alias("p")).select("row", "p.*"))
    names = ["fingerprint", *[f"{v}_fingerprint" for v in printed]]
    near = [f"near_{v}" for v in versions]
    return (rows.select("row", "kept")
            .join(prints.groupBy("row").agg(*[side("fingerprint", i).alias(n) for i, n in enumerate(names)]), "row", "left")
            .join(alike.groupBy("row").agg(*[side("likeness", i).alias(n) for i, n in enumerate(near)]), "row")
            .select("kept.*", *[F.coalesce(n, F.lit("")).alias(n) for n in names], *near))
