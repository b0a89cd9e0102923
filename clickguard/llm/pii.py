"""Personal data and the terms that give it away.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Beside them, corpus-wide co-occurrence shows which words reveal such a value:
a word discloses a value when knowing that a document holds the word tells
nearly as much about the value as the value itself would, measured as
pointwise mutual information against the value's own information content.
Disclosing words are marked wherever they stand, in any document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import BY_KIND, LOWER, hash_words, mix, row_of, slices, text_buffers, window_hashes
from clickguard.session import reusable, ship_package

#: Kinds of spans; ``term`` marks words that disclose a value of another kind.
KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a match would only repeat a failed attempt from further back.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Terms are runs of letters, digits and non-ASCII bytes.
_TERMS = (BY_KIND == 1).astype(np.uint8)

#: Each salt gives one sketch of a text; copies with few changes agree in at least one of them.
_SALTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)
_SKETCHES = ("a", "b", "c")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, looked for around each @ so that long words cost no repeated scans."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values that the patterns find, in order.

    Matches of one kind don't overlap; a match that fails its further check
    is passed over as a whole.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _signed(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def values_with_terms(documents: DataFrame) -> DataFrame:
    """One row per document with personal data: (entities, terms, a, b, c).

    ``entities`` and ``terms`` are hashes of the distinct values and of the
    distinct words outside them.  ``a``, ``b`` and ``c`` are minima over the
    hashes of all runs of five words, by which copies are told.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            entities, others = [], []
            for text in batch["text"].to_pylist():
                if found := find_personal_data(text or ""):
                    entities.append(list({_signed(f"{kind}:{text[a:b]}") for a, kind, b in found}))
                    others.append(_without(text, found))
            words = hash_words(pa.array(others, pa.string()), _TERMS, LOWER)
            each = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            runs = [window_hashes(h, min(5, len(h))) if len(h) else np.zeros(1, np.uint64) for h in each]
            sketches = [pa.array([int(mix(r ^ salt).min().view(np.int64)) for r in runs], pa.int64())
                        for salt in _SALTS]
            yield pa.record_batch([pa.array(entities, pa.list_(pa.int64())),
                                   pa.array([np.unique(h).view(np.int64) for h in each], pa.list_(pa.int64())),
                                   *sketches], ["entities", "terms", *_SKETCHES])

    return documents.select("text").mapInArrow(
        scan, "entities array<bigint>, terms array<bigint>, a bigint, b bigint, c bigint")


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, _, end in spans:
        out.append(text[done:start])
        done = max(done, end)
    return " ".join([*out, text[done:]])


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Number of documents that hold each word: (term, documents)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = hash_words(batch["text"], _TERMS, LOWER)
            order = np.lexsort((row_of(words.first), words.hash))
            term, row = words.hash[order], row_of(words.first)[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
            terms, n = np.unique(term[new], return_counts=True)
            yield pa.record_batch({"term": pa.array(terms.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    return documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("documents"))


def _several_texts() -> Column:
    """Whether the rows of a group come from texts that are no copies of each other."""
    return (F.min("a") != F.max("a")) & (F.min("b") != F.max("b")) & (F.min("c") != F.max("c"))


def disclosing_terms(documents: DataFrame, least_disclosure: float = 0.9) -> DataFrame:
    """Terms that reveal a value anywhere in the corpus: (term).

    Term and value count as met when one document holds both, however far
    apart.  The term must carry ``least_disclosure`` of the value's
    information content.  Rare words reach that by chance, so the meetings
    must also be too many for chance to bring about with any term of the
    vocabulary, and lie in texts that are no copies of each other.
    """
    held = reusable(values_with_terms(documents))
    values = held.select(F.explode("entities").alias("entity"), "terms", *_SKETCHES)
    entities = values.groupBy("entity").agg(F.count("*").alias("alone"), _several_texts().alias("several")).where(
        "several").drop("several")
    pairs = reusable(values.join(entities, "entity").select(
        "entity", "alone", F.explode("terms").alias("term"), *_SKETCHES).groupBy("entity", "alone", "term").agg(
        F.count("*").alias("both"), _several_texts().alias("several")).where("several").drop("several"))
    if pairs.isEmpty():
        return pairs.select("term")
    n = F.lit(float(documents.count()))
    frequencies = reusable(document_frequencies(documents).where("documents > 1"))
    information = F.log2(n / F.col("alone"))
    mutual = F.log2(n * F.col("both") / (F.col("alone") * F.col("documents")))
    return pairs.join(frequencies, "term").where(
        (mutual >= least_disclosure * information)
        & (F.col("both") * information >= F.log2(F.lit(float(frequencies.count()))))).select("term").distinct()


def find_spans(texts: pa.Array, terms: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all values and of the given terms outside them, for each text; ``terms`` are sorted."""
    found = [find_personal_data(text or "") for text in texts.to_pylist()]
    words = hash_words(texts, _TERMS, LOWER)
    if not len(terms) or not len(words.hash):
        return found
    hashes = words.hash.view(np.int64)
    hits = np.flatnonzero(terms[np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)] == hashes)
    if len(hits):
        data, offsets = text_buffers(texts)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        rows = row_of(words.first)[hits]
        first = characters[offsets[rows]]
        places: dict[int, list[tuple[int, int]]] = {}
        for row, start, end in zip(rows.tolist(), (characters[words.start[hits]] - first).tolist(),
                                   (characters[words.end[hits]] - first).tolist(), strict=True):
            places.setdefault(row, []).append((start, end))
        for row, spans in places.items():
            starts = [s for s, _, _ in found[row]]
            ends = [0, *accumulate((e for _, _, e in found[row]), max)]
            found[row] = sorted(found[row] + [(a, TERM, b) for a, b in spans if ends[bisect_left(starts, b)] <= a])
    return found


def _terms_of(documents: DataFrame) -> np.ndarray:
    """Disclosing terms in order, 8 bytes each, to be sent to every task."""
    ship_package(documents.sparkSession)
    return np.sort(disclosing_terms(documents).toArrow()["term"].to_numpy())


def personal_spans(documents: DataFrame) -> DataFrame:
    """Spans of personal data and of disclosing terms: (doc_id, spans), one row per document.

    ``spans`` holds (start, kind, end) in order, in characters, with ``kind``
    a position in KINDS and the end exclusive.  Null and empty texts have
    none.  Terms are marked wherever they stand, also in documents without
    the value that they disclose.
    """
    terms = _terms_of(documents)
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<start: int, kind: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans]
                         for part in slices(texts) for spans in find_spans(part, terms)], pa.list_(span))

    return documents.select("doc_id", scan("text").alias("spans"))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def spans_text(spans: Column) -> Column:
    """kind:start:end of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitise(documents: DataFrame) -> DataFrame:
    """Replace every span of ``text`` by its kind in angle brackets; texts without any stay as they are.

    Overlapping spans are replaced as one, under the kind of the first.
    """
    terms = _terms_of(documents)

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([_replaced(text, spans) if spans else text for part in slices(texts)
                         for text, spans in zip(part.to_pylist(), find_spans(part, terms), strict=True)], pa.string())

    return documents.withColumn("text", replace("text"))


def _replaced(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
