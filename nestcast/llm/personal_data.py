"""Personal identifiers in texts: known formats first, then more of them by where they stand.

Addresses, card and phone numbers and credentials are found by format. These seeds teach which words come
before an identifier: a phrase after which nearly all different values are identifiers is
trusted, the other values after it count as identifiers too, and those may in turn support
further phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import row_key, stored, table

KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = KINDS.index("secret")

# A match can only begin where its run of characters begins; saying so keeps the search
# linear on long runs.
EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Access keys known by their beginning, and values assigned to a name that stands for a credential.
CREDENTIAL = re.compile(r"(?<![A-Za-z0-9])((?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])|"
                        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?[ \t]{0,8}[=:][ \t]{0,8}[\"']?([^\s\"']{8,})")
#: What may be an identifier if the words before it say so: up to three letters, then five digits
#: or more, also in groups with spaces, marks or brackets between them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9])(?:[A-Za-z]{0,3}|\()[0-9](?:[ .()-]{0,2}[0-9]){4,}(?![A-Za-z0-9])")
DIGITS = re.compile(r"[0-9]")

CONTEXT = 2  # words before a value that make a phrase
SUPPORT = 5  # different identifiers that a trusted phrase has at least
CONFIDENCE = 0.9  # least share of identifiers among its different values

SPANS = "array<struct<kind:int,start:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of identifiers in known formats, in the order of ``KINDS``."""
    spans = [(0, *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    if not DIGITS.search(text):
        return spans
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]
    return spans


def credentials(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of access keys, passwords and the like; an assigned value needs a digit."""
    return [(SECRET, *m.span(m.lastindex)) for m in CREDENTIAL.finditer(text) if m[1] or DIGITS.search(m[2])]


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """All spans that their format gives away."""
    return known_formats(text) + credentials(text)


def _phrase(text: str, start: int) -> str | None:
    """The words before a position, lower-cased, or a hash of long ones.

    None where there are too few, or only marks.
    """
    reach = 40
    while True:
        words = text[max(0, start - reach):start].split()
        if len(words) > CONTEXT or reach >= start:
            break
        reach *= 4
    phrase = " ".join(words[-CONTEXT:]).lower()
    if len(words) < CONTEXT or not any(map(str.isalpha, phrase)):
        return None
    return phrase if len(phrase) <= 80 else xxhash.xxh3_128_hexdigest(phrase.encode("utf-8", "surrogatepass"))


def _values(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Values with the phrase before them: the known identifiers and candidates between those."""
    found, at = list(spans), 0
    if DIGITS.search(text):
        for a, b in [*sorted((a, b) for _, a, b in spans), (len(text), len(text))]:
            if a > at:
                found += [(-1, *m.span()) for m in CANDIDATE.finditer(text, at, a)]
            at = max(at, b)
    return [{"phrase": p, "value": text[a:b], "kind": k, "start": a, "end": b}
            for k, a, b in found if (p := _phrase(text, a))]


def scanned(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each row: key, id, base (spans of ``identifiers``), and values with their phrases."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = list(map(identifiers, texts))
            yield pd.DataFrame({
                "key": batch["key"], "id": batch["id"],
                "base": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans],
                "found": list(map(_values, texts, spans))})

    rows = docs.select(row_key(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(scan, f"key long, id {rows.schema['id'].dataType.simpleString()}, base {SPANS}, "
                                  "found array<struct<phrase:string,value:string,kind:int,start:int,end:int>>")


def trusted_phrases(spark: SparkSession, values: DataFrame) -> DataFrame:
    """Phrases whose values are identifiers, with the kind that most of those have.

    ``values`` has phrase, value and kind (-1: not known). Each round scores phrases by their
    different values and passes the verdict on to the values of trusted phrases, until no
    further phrase is trusted. Known values only grow in number, so this ends.
    """
    edges = stored(spark, values.groupBy("phrase", "value").agg(F.max("kind").alias("kind")), "phrases")
    known = edges.where("kind >= 0").groupBy("value").agg(F.max("kind").alias("known"))
    before = -1
    while True:
        scored = edges.join(known, "value", "left").groupBy("phrase").agg(
            F.count("known").alias("support"), F.count(F.lit(1)).alias("total"), F.mode("known", True).alias("kind"))
        trusted = stored(spark, scored.where((F.col("support") >= SUPPORT) & (F.col("support") >= CONFIDENCE * F.col("total")))
                         .select("phrase", "kind"), "phrases")
        count = trusted.count()
        if count <= max(before, 0):
            return trusted
        before = count
        gained = edges.drop("kind").join(trusted, "phrase").select("value", F.col("kind").alias("known"))
        known = stored(spark, known.unionByName(gained).groupBy("value").agg(F.max("known").alias("known")), "known")


def spans_by_context(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Per row key, the spans that only their phrase gives away. Few rows have any."""
    values = scan.select("key", F.inline("found"))
    trusted = trusted_phrases(spark, values.select("phrase", "value", "kind"))
    added = values.where("kind < 0").drop("kind").join(trusted, "phrase")
    return stored(spark, added.groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")), "spans")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, base (spans of addresses, cards and phones) and spans (all).

    Offsets count code points, the end excluded. A null text has none.
    """
    scan = stored(spark, scanned(docs, id_column, text_column), "personal-data")
    out = scan.drop("found").join(spans_by_context(spark, scan), "key", "left")
    base = F.filter("base", lambda s: s["kind"] < SECRET)
    return out.select(F.col("id").alias(id_column), base.alias("base"), F.concat("base", F.coalesce("added", F.array().cast(SPANS))).alias("spans"))


def redacted(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every identifier in its text replaced by its kind, such as ``<email>``.

    Null and empty texts stay as they are; no row is dropped.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series, added: pd.Series) -> pd.Series:
        def one(text: str | None, more) -> str | None:
            if not text:
                return text
            spans = identifiers(text) + [(s["kind"], s["start"], s["end"]) for s in (more if more is not None else [])]
            parts, at = [], 0
            for a, b, kind in sorted((a, b, k) for k, a, b in spans):
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[kind]}>"]
                at = max(at, b)  # of overlapping spans the first names the kind
            return "".join([*parts, text[at:]])
        return pd.Series(map(one, texts, added), dtype=object)

    scan = stored(spark, scanned(docs, id_column, text_column), "personal-data")
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("doc")
    rows = docs.select(row_key(id_column, text_column).alias("key"), own).join(spans_by_context(spark, scan), "key", "left")
    text = mask(F.col(f"doc.{text_column}"), F.col("added"))
    return rows.select(*[text.alias(c) if c == text_column else F.col(f"doc.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal identifiers in every document: counts by kind and all places."""
    out = personal_data(spark, table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return out.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:SECRET])],
                      F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                      F.size("spans").cast("long").alias("n_spans"))
