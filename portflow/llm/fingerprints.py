"""I-Match fingerprints: hashes of the terms of a text that are neither too common
nor too rare.

A lexicon holds the terms within a band of inverse document frequency. A text's
distinct lexicon terms are sorted and hashed for many random subsets of the
lexicon, from all of it down to a thousandth. Two texts that differ in some terms
still agree on the subsets without any of those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.hashing import chunks, mix, word_hashes
from portflow.llm.ordering import in_id_order

_SHUFFLES = np.arange(1, 17, dtype=np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03)
_HALVINGS = 11
_LIMITS = np.array([2 ** (64 - k) - 1 for k in range(_HALVINGS)], dtype=np.uint64)
_SLOTS = len(_SHUFFLES) * _HALVINGS


@dataclass(frozen=True)
class Lexicon:
    """The terms that fingerprints are made of, as sorted hashes."""

    kept: np.ndarray

    def holds(self, terms: np.ndarray) -> np.ndarray:
        """Which of the hashed terms are in the lexicon."""
        if not len(self.kept):
            return np.zeros(len(terms), dtype=bool)
        return self.kept[np.minimum(np.searchsorted(self.kept, terms), len(self.kept) - 1)] == terms

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """One row of 16-bit hashes per text, 0 where a subset has none of its terms.
        A text without any lexicon term has its own hash throughout, 1 if empty."""
        out = np.zeros((len(texts), _SLOTS), dtype=np.uint16)
        for start, part in chunks(texts):
            words, first = word_hashes(part)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                terms = np.unique(words[a:b])
                terms = terms[self.holds(terms)]
                if len(terms):
                    out[start + i] = _subset_hashes(terms)
                else:
                    text = part[i].as_py() or ""
                    out[start + i] = xxhash.xxh64_intdigest(text) % 65535 + 1 if text else 1
        return out


def _subset_hashes(terms: np.ndarray) -> np.ndarray:
    """Hash of the terms in each random subset; a subset holds the terms whose
    shuffled value is below its limit."""
    order = np.sort(mix(terms + _SHUFFLES), axis=1)
    sums = np.cumsum(mix(order), axis=1, dtype=np.uint64)
    out = np.zeros((len(order), _HALVINGS), dtype=np.uint64)
    for row, total, values in zip(out, sums, order):
        size = np.searchsorted(values, _LIMITS, side="right")
        row[:] = np.where(size > 0, mix(total[size - 1]) % np.uint64(65535) + np.uint64(1), 0)
    return out.ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of random orders of the lexicon, row by row, in which two fingerprints
    agree on a subset that has terms."""
    agree = (a == b) & (a > 0)
    return agree.reshape(len(a), len(_SHUFFLES), _HALVINGS).any(axis=2).mean(axis=1)


def term_counts(texts: DataFrame, most_held: int = 1 << 20) -> DataFrame:
    """(term, texts): in how many rows of the only column of `texts` each hashed term
    occurs. Tasks add up what they find in about `most_held` terms before they send it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                words, first = word_hashes(part)
                held += [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
                size += len(words)
                if size > most_held:
                    yield _counted(held)
                    held, size = [], 0
        yield _counted(held)

    return texts.mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    terms, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
    return pa.record_batch({"term": pa.array(terms.view(np.int64)), "texts": pa.array(counts.astype(np.int64))})


def train_lexicon(docs: DataFrame, text_col: str = "text", least_idf: float = 3.0, most_idf: float = 9.0) -> Lexicon:
    """Terms whose log(texts / texts with the term) lies in the band, by counts over
    all texts. Terms of a single text are always too rare, as no other text has them.
    In a corpus too small for `least_idf`, only terms of every text are too common.

    The lexicon does not grow with the corpus: at most exp(most_idf) times the mean
    number of distinct terms of a text are frequent enough for it."""
    texts = docs.select(text_col)
    total = max(texts.count(), 1)
    most = total * np.exp(-least_idf) if total * np.exp(-least_idf) >= 2 else total - 1
    band = term_counts(texts).where(F.col("texts").between(max(2.0, float(total * np.exp(-most_idf))), float(most)))
    return Lexicon(np.sort(band.select("term").toArrow()["term"].to_numpy().view(np.uint64)))


def _text(prints: np.ndarray) -> pa.Array:
    return pa.array([row.astype(">u2").tobytes().hex() for row in prints], pa.string())


def fingerprint(lexicon: Lexicon, text: Column) -> Column:
    """Fingerprint of each text in hexadecimal, four digits per subset. Null is
    taken as empty; equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return _text(lexicon.fingerprints(texts))

    return made(text)


def edit_response(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = 16 << 20) -> DataFrame:
    """How fingerprints respond when the second half of each text is replaced.

    The last half of the characters gives way to as many from the beginning of the
    next document by id (all of it if shorter); the first document follows the
    last. Returns per row the id, n_chars, the SHA-256 and fingerprint of the
    edited text, the text's own fingerprint, and its likeness to the edited text
    and to the next document. Null counts as empty; rows with equal ids follow each
    other in a fixed order; no rows give no rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, len(batch), 1000):
                piece = batch.slice(start, 1000)
                texts, own = piece.column("text").to_pylist(), lexicon.fingerprints(piece.column("text"))
                rows = [(i, t, e) for i, t, e in zip(piece.column("id").to_pylist(), texts, piece.column("extra").to_pylist())]
                if held:
                    rows, own = [held[0], *rows], np.concatenate([held[1], own])
                held = rows[-1], own[-1:]
                keep = [k for k in range(len(rows) - 1) if not rows[k][2]]
                edited = [rows[k][1][: len(rows[k][1]) - len(rows[k][1]) // 2] + rows[k + 1][1][: len(rows[k][1]) // 2] for k in keep]
                prints = lexicon.fingerprints(pa.array(edited, pa.string()))
                now, after = own[keep], own[[k + 1 for k in keep]]
                yield pa.record_batch({
                    "id": pa.array([rows[k][0] for k in keep], pa.int64()), "n_chars": pa.array([len(rows[k][1]) for k in keep], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    "fingerprint": _text(now), "edited_fingerprint": _text(prints),
                    "near_edited": pa.array(likeness(now, prints)), "near_next": pa.array(likeness(now, after))})

    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ordered = in_id_order(docs, id_col, text_col, part_bytes, with_next=True)
    return ordered.mapInArrow(compare, schema).withColumnRenamed("id", id_col)
