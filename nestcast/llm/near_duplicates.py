"""Groups of documents whose sets of word shingles are nearly equal, found without comparing all pairs.

Two sets with a Jaccard similarity of at least t share one of their first (1 - t) n + 1
shingles under every global order. Orders that put rare shingles first leave almost nothing
to compare: text found nowhere else fills the prefix of most documents. A pair must pass
under several such orders, and a parity sketch must allow it, before its sets are compared.

Equal sets count as one from the start. In each crowd around a shared shingle, documents are
first compared with single members, which joins most of them; only what that leaves apart is
paired up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from nestcast.llm.components import components
from nestcast.llm.texts import among, row_key, shingle_hashes, stored, table, word_hashes, words_of

SKETCH = 8  # 64-bit words of a parity sketch
#: Tie-breaks of the global orders; each orders equally frequent shingles in its own way.
ORDERS = (lambda token: token, lambda token: F.hash(token))

HUBS = 3  # times that every crowd is compared with one of its members

BITS = [f"s{i}" for i in range(SKETCH)]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of a text, A to Z lower-cased, as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(words_of(text, lower=True)), size))


def set_key(shingles: np.ndarray) -> int | None:
    """A key that equal sets share; None for the empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes(), seed=len(shingles)) - (1 << 63) if len(shingles) else None


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit k tells whether an odd number of shingles falls on k.

    Two sketches differ in no more bits than their sets differ in members.
    """
    odd = np.bincount((shingles % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def listed_shingles(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles among which a document's prefix is sought, and how many are surplus.

    All global orders begin with the same part of all shingles, chosen by hash and large
    enough for most prefixes; a document with too few of those adds its lowest others.
    """
    prefix = len(shingles) - -(-percent * len(shingles) // 100) + 1
    limit = np.uint64(min(1.0, 2 * (1 - percent / 100)) * (2**64 - 2**12))
    cut = max(int(np.searchsorted(shingles, limit, "right")), min(prefix, len(shingles)))
    tokens = np.unique((shingles[:cut] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)).view(np.int32)
    return tokens, max(0, len(tokens) - prefix)


def _sets(docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """Per row: key, id, set (its key), n, surplus, tokens and the parity sketch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            tokens = [listed_shingles(s, percent) if len(s) else (np.empty(0, np.int32), 0) for s in sets]
            sketches = np.array([parity_sketch(s) for s in sets], np.int64).reshape(-1, SKETCH)
            yield pd.DataFrame({
                "key": batch["key"], "id": batch["id"], "set": pd.Series(list(map(set_key, sets)), dtype="Int64"),
                "n": list(map(len, sets)), "surplus": [s for _, s in tokens], "tokens": [t for t, _ in tokens],
                **{c: sketches[:, i] for i, c in enumerate(BITS)}})

    rows = docs.select(row_key(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(run, f"key long, id {rows.schema['id'].dataType.simpleString()}, set long, n long, surplus int, "
                                 f"tokens array<int>, {', '.join(f'{c} long' for c in BITS)}")


def _prefixes(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(set, token) where the token lies in the set's prefix and in another set too.

    in_0, in_1, ... tell under which orders; own is the share of the set's listed shingles
    that no other set has.
    """
    rows = rows.where("set is not null")
    tokens = rows.select("set", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.min("set").alias("low"), F.max("set").alias("high"))
    shared = tokens.join(common.where("low < high").select("token", "df"), "token").distinct()
    each = Window.partitionBy("set")
    # What holds for a whole set joins late, so that it doesn't travel with every token.
    whole = rows.groupBy("set").agg(F.first("surplus").alias("surplus"), F.first(F.size("tokens")).alias("listed"))
    shared = shared.withColumn("found", F.count(F.lit(1)).over(each)).join(whole, "set")
    shared = shared.withColumn("room", F.col("found") - F.col("surplus")).where("room > 0")
    ranks = {f"in_{i}": F.row_number().over(each.orderBy("df", order(F.col("token")), "token")) <= F.col("room")
             for i, order in enumerate(ORDERS)}
    out = shared.withColumns(ranks).where(" or ".join(ranks))
    return stored(spark, out.select("set", "token", (1 - F.col("found") / F.col("listed")).alias("own"), *ranks), "prefixes")


def _possible(percent: int) -> Column:
    """Whether sizes and sketches of a and b allow the similarity."""
    differing = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in BITS), F.lit(0))
    a, b = F.col("a.n"), F.col("b.n")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differing <= (100 - percent) * (a + b))


def _verified(spark: SparkSession, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by their whole sets."""
    pairs = stored(spark, pairs, "pairs")
    needed = stored(spark, pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "paired")
    sets = among(sets, needed, "set")
    a, b = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(a, "a").join(b, "b").where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def _linked_sets(spark: SparkSession, docs: DataFrame, rows: DataFrame, text_column: str, id_column: str,
                 size: int, percent: int) -> DataFrame:
    """(node, component) for every set that is similar to a different one."""
    prefixes = _prefixes(spark, rows)
    sketch = rows.join(prefixes.select("set").distinct(), "set", "left_semi").groupBy("set").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), *[F.first(c).alias(c) for c in BITS])
    sketch = stored(spark, sketch, "sketches")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"set": list(map(set_key, sets)), "shingles": [s.view(np.int64) for s in sets]})

    texts = docs.select(row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    chosen = among(texts, sketch.select("key"), "key").dropDuplicates(["key"])
    sets = stored(spark, chosen.select("text").mapInPandas(whole, "set long, shingles array<long>"), "sets")
    sizes = sketch.drop("key")

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs whose sizes and sketches allow the similarity."""
        a, b = sizes.alias("a"), sizes.alias("b")
        return pairs.join(a, F.col("left") == F.col("a.set")).join(b, F.col("right") == F.col("b.set")).where(
            _possible(percent)).select(F.col("left").alias("a"), F.col("right").alias("b"))

    def members(found: DataFrame | None) -> DataFrame:
        """The prefixes with the component that each set is known to be in."""
        if found is None:
            return prefixes.withColumn("component", F.col("set"))
        return prefixes.join(found, F.col("set") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set"))

    links = found = None
    for turn in range(HUBS):
        crowd = members(found).where("in_0")
        # First the most typical set around each shingle, then that of any component there.
        choice = F.struct(F.xxhash64("component", "token") if turn else F.lit(0), "own", "set", "component")
        hubs = crowd.join(crowd.groupBy("token").agg(F.min(choice).alias("hub")), "token").where("component <> hub.component")
        pairs = hubs.select(F.least("set", "hub.set").alias("left"), F.greatest("set", "hub.set").alias("right")).distinct()
        new = _verified(spark, possible(pairs), sets, percent)
        links = stored(spark, new if links is None else links.unionByName(new), "links")
        found = components(spark, links)

    crowd = members(found).join(sizes, "set")
    pairs = None
    for i in range(len(ORDERS)):
        side = crowd.where(f"in_{i}")
        new = side.alias("a").join(side.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.set") < F.col("b.set"))
                                   & (F.col("a.component") != F.col("b.component")) & _possible(percent))
        new = new.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
        pairs = new if pairs is None else pairs.join(new, ["a", "b"])
    return components(spark, links.unionByName(_verified(spark, pairs, sets, percent)))


def grouped(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """For every row of ``docs``: key, id, n (shingles) and component, the smallest id it is linked to.

    Rows link when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` %. A text with fewer words is one shingle; one without words links with none.
    """
    rows = stored(spark, _sets(docs, id_column, text_column, size, percent), "shingle-sets")
    linked = _linked_sets(spark, docs, rows, text_column, id_column, size, percent)
    own = rows.select("key", "id", "set", "n").join(linked, F.col("set") == F.col("node"), "left").select(
        "key", "id", "n", F.coalesce("component", "set").alias("group"))
    own = stored(spark, own, "groups")
    several = own.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key")).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return own.join(stored(spark, several.drop("rows"), "groups"), "group", "left").select(
        "key", "id", "n", F.coalesce("first.id", "id").alias("component"), F.coalesce("first.key", "key").alias("first_key"))


def one_of_each(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest id.

    Rows without words all stay, but for repeated rows with the same id.
    """
    rows = stored(spark, grouped(spark, docs, size, percent, id_column, text_column), "near-duplicates")
    gone = rows.where("key <> first_key").select("key").distinct()
    repeated = stored(spark, rows.where("key = first_key").groupBy("key").count().where("count > 1").select("key"), "repeated")
    keyed = docs.select(row_key(id_column, text_column).alias("key"), F.struct(*[F.col(c) for c in docs.columns]).alias("doc"))
    out = keyed.join(stored(spark, gone.unionByName(repeated), "dropped"), "key", "left_anti")
    if not repeated.isEmpty():
        out = out.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return out.select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 90 % of their three-word shingles."""
    out = grouped(spark, table(spark, folder, "documents"), size=3, percent=90)
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
