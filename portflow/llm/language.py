"""Identifies the language of texts with character language models.

Each language gets an interpolated Kneser-Ney model of character sequences. Spark
counts all of the longest sequences; those of lower orders follow from them as
numbers of distinct predecessors. The models of all languages share one table per
order, with the log probability of each sequence in every language. Tasks write the
tables to the shared folder as arrays sorted by hash, which scoring maps into memory.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.calibration import Calibration, isotonic
from portflow.llm.hashing import chunks, mix
from portflow.llm.sums import sum_arrays
from portflow.session import work_dir

UNKNOWN = "und"
_ORDER = 4
#: Two characters of 21 bits make half a sequence.
_BITS = 21
_CHAR = (1 << _BITS) - 1
_CHARACTERS = 0x110000
_DISCOUNT = 0.75
_SPACE = 32
_INDEX_BITS = 18
_CHUNK_BYTES = 1 << 19


def _letters() -> np.ndarray:
    """Lower-case form of each character; white space for all but letters."""
    table = np.full(_CHARACTERS, _SPACE, dtype=np.int64)
    for c in range(_CHARACTERS):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_LETTERS = _letters()


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the sequence that ends at each character of all texts, and the
    text of each. Only letters and single blanks between them count."""
    values = texts.fill_null("").to_pylist()
    chars = np.frombuffer(" ".join(["", *values]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(v) + 1 for v in values], dtype=np.int64)
    text = np.repeat(np.arange(len(values)), sizes)
    low = _LETTERS[chars]
    kept = low != _SPACE
    kept[1:] |= low[:-1] != _SPACE
    kept[np.cumsum(sizes) - sizes] = True
    low, text = low[kept], text[kept]
    codes = np.zeros((len(low), 2), dtype=np.int64)
    for back in range(_ORDER):
        before = np.full(len(low), _SPACE, dtype=np.int64)
        before[back:] = np.where(text[back:] == text[: len(text) - back], low[: len(low) - back], _SPACE)
        codes[:, 1 - back // 2] |= before << (_BITS * (back % 2))
    predicted = np.ones(len(text), dtype=bool)
    predicted[1:] = text[1:] == text[:-1]
    predicted[0] = False
    return codes[predicted], text[predicted]


def _tail(first, last, order: int):
    """Both halves of the last `order` characters of sequences, as arrays or columns."""
    if order > 2:
        return (first if order == _ORDER else _and(first, _CHAR)), last
    return first * 0, (last if order == 2 else _and(last, _CHAR) if order else last * 0)


def _context(first, last):
    """Both halves of sequences without their last character."""
    if isinstance(first, Column):
        return F.shiftright(first, _BITS), F.shiftleft(_and(first, _CHAR), _BITS) + F.shiftright(last, _BITS)
    return first >> _BITS, (_and(first, _CHAR) << _BITS) + (last >> _BITS)


def _and(half, mask: int):
    return half.bitwiseAND(F.lit(mask).cast("long")) if isinstance(half, Column) else half & mask


def _hashes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(mix(first.astype(np.uint64) + np.uint64(1)) + last.astype(np.uint64))


def _part(first, last, parts: int):
    """Number of the file that holds a sequence."""
    return (first * 31 + last) % parts


@dataclass(frozen=True)
class _Table:
    """Sorted hashes with one row of values each."""

    hashes: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    longest: int

    @classmethod
    def read(cls, path: str) -> "_Table":
        hashes, values = _load(f"{path}.hashes.npy"), _load(f"{path}.values.npy")
        edges = np.arange(1, 1 << _INDEX_BITS, dtype=np.uint64) << np.uint64(64 - _INDEX_BITS)
        starts = np.concatenate([[0], np.searchsorted(hashes[:-1], edges), [len(hashes) - 1]])
        return cls(hashes, values, starts, int(np.diff(starts).max(initial=0)))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        slot = (hashes >> np.uint64(64 - _INDEX_BITS)).astype(np.int64)
        at, out = self.starts[slot], np.full(len(hashes), -1)
        todo = np.arange(len(hashes))
        for _ in range(self.longest):
            hit = (self.hashes[at] == hashes[todo]) & (at < self.starts[slot[todo] + 1])
            out[todo[hit]] = at[hit]
            left = ~hit & (at + 1 < self.starts[slot[todo] + 1])
            todo, at = todo[left], at[left] + 1
            if not len(todo):
                break
        return out


def _load(uri: str) -> np.ndarray:
    """An array's file, mapped into memory where the folder is mounted."""
    files, path = fs.FileSystem.from_uri(uri)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with files.open_input_stream(path) as stored:
        return np.load(io.BytesIO(stored.read()))


_read = cache(_Table.read)


@dataclass(frozen=True)
class _Stored:
    """A table in files, by part; parts without rows have none."""

    files: tuple[str | None, ...]

    def values(self, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of each sequence, zeros if missing, and whether it was found."""
        out, found = np.zeros((len(first), width), np.float32), np.zeros(len(first), dtype=bool)
        hashes = _hashes(first, last)
        part = _part(first, last, len(self.files)) if len(self.files) > 1 else None
        for k, path in enumerate(self.files):
            own = np.arange(len(first)) if part is None else np.flatnonzero(part == k)
            if path and len(own):
                table = _read(path)
                row = table.find(hashes[own])
                hit = row >= 0
                out[own[hit]], found[own[hit]] = table.values[row[hit]], True
        return out, found


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their character models and calibrated certainty."""

    languages: list[str]
    chances: list[_Stored]
    weights: list[_Stored]
    certainty: Calibration

    def _log_chance(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Log probability, per language, of each sequence's last character."""
        if order == 0:
            return np.full((len(codes), len(self.languages)), -np.log(_CHARACTERS), dtype=np.float32)
        out, found = self.chances[order - 1].values(*_tail(*codes.T, order), len(self.languages))
        new = np.flatnonzero(~found)
        if len(new):
            # The share that a context leaves to shorter ones; all of it if never met.
            weight, _ = self.weights[order - 1].values(*_tail(*_context(*codes[new].T), order - 1), len(self.languages))
            out[new] = self._log_chance(codes[new], order - 1) + weight
        return out

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Nats per character of each text under each language; NaN without letters."""
        parts = [np.zeros((0, len(self.languages)))]
        for _, part in chunks(texts, _CHUNK_BYTES):
            codes, text = _sequences(part)
            chance = self._log_chance(codes, _ORDER)
            sums = np.column_stack([np.bincount(text, chance[:, k], len(part)) for k in range(len(self.languages))])
            letters = np.bincount(text, (codes[:, 1] & _CHAR) != _SPACE, len(part))
            size = np.where(letters > 0, np.bincount(text, minlength=len(part)), np.nan)
            parts.append(-sums / size[:, None])
        return np.concatenate(parts)

    def identify(self, texts: pa.Array, least: float = 0.0) -> tuple[list[str], np.ndarray]:
        """Best language and certainty of each text; `und` below `least`, and with
        certainty 0 for texts without letters."""
        entropy = self.cross_entropies(texts)
        some = ~np.isnan(entropy[:, 0])
        best = np.where(some, np.argmin(np.where(some[:, None], entropy, 0), axis=1), -1)
        certainty = np.where(some, self.certainty(_lead(np.where(some[:, None], entropy, 0))), 0.0)
        names = [self.languages[b] if b >= 0 and c >= least else UNKNOWN for b, c in zip(best, certainty)]
        return names, np.round(certainty, 6)


def _lead(entropy: np.ndarray) -> np.ndarray:
    """How far the best language is ahead of the second."""
    if entropy.shape[1] < 2:
        return np.ones(len(entropy))
    first = np.sort(entropy, axis=1)
    return first[:, 1] - first[:, 0]


def _merged(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, where, at = np.unique(_hashes(*codes.T), return_index=True, return_inverse=True)
    return codes[where], np.bincount(at, times, len(where)).astype(np.int64)


def _counts(name: str, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    first, last = (pa.array(np.ascontiguousarray(half)) for half in codes.T)
    return pa.record_batch({"lang": pa.array([name] * len(codes), pa.string()), "first": first, "last": last, "times": pa.array(times, pa.int64())})


def _store(rows: DataFrame, value: str, path: str, part_rows: int) -> _Stored:
    """Write (first, last, value) as sorted arrays, one pair of files per part."""
    parts = max(1, -(-rows.count() // part_rows))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        first, last, part = (table.column(c).to_numpy() for c in ("first", "last", "part"))
        values = table.column("value").combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        hashes = _hashes(first, last)
        for k in np.unique(part):
            own = np.flatnonzero(part == k)
            own = own[np.argsort(hashes[own])]
            name = f"{path}-{k}-{uuid.uuid4().hex}"
            # One more hash, so that looking behind the last is safe.
            for kind, array in (("hashes", np.append(hashes[own], np.uint64(0))), ("values", values[own])):
                files, file = fs.FileSystem.from_uri(f"{name}.{kind}.npy")
                content = io.BytesIO()
                np.save(content, array)
                with files.open_output_stream(file) as out:
                    out.write(content.getbuffer())
            yield pa.record_batch({"part": pa.array([k], pa.int64()), "name": pa.array([name])})

    dealt = rows.select("first", "last", F.col(value).cast("array<float>").alias("value"), _part(F.col("first"), F.col("last"), parts).alias("part"))
    names = {r["part"]: r["name"] for r in dealt.repartition(parts, "part").mapInArrow(write, "part long, name string").collect()}
    return _Stored(tuple(names.get(k) for k in range(parts)))


def _kneser_ney(counted: DataFrame, languages: int, folder: str, part_rows: int) -> tuple[list[_Stored], list[_Stored]]:
    """Chances per order and back-off weights per context length from the longest
    sequences (lang, first, last, times), `lang` being the language's number."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    first, last = F.col("first"), F.col("last")
    levels = [counted]
    for order in range(_ORDER - 1, 0, -1):
        tail = [c.alias(n) for c, n in zip(_tail(first, last, order), ("first", "last"))]
        levels.insert(0, levels[0].select("lang", *tail).groupBy("lang", "first", "last").agg(F.count("*").alias("times")).checkpoint())
    every = F.sequence(F.lit(0), F.lit(languages - 1))

    def dense(value: str) -> Column:
        known = F.map_from_entries(F.collect_list(F.struct("lang", F.col(value).cast("double"))))
        return F.transform(every, lambda k: F.coalesce(F.try_element_at(known, k), F.lit(0.0))).alias(value)

    chances, weights, shorter = [], [], None
    for order, level in enumerate(levels, 1):
        before = [c.alias(n) for c, n in zip(_context(first, last), ("c1", "c2"))]
        contexts = level.groupBy("lang", *before).agg(F.sum("times").alias("total"), F.count("*").alias("kinds")).groupBy("c1", "c2").agg(dense("total"), dense("kinds")).checkpoint()
        rows = level.groupBy("first", "last").agg(dense("times")).select("*", *before).join(contexts, ["c1", "c2"])
        if shorter is None:
            rows = rows.withColumn("less", F.transform(every, lambda k: F.lit(1 / _CHARACTERS)))
        else:
            tail = [c.alias(n) for c, n in zip(_tail(first, last, order - 1), ("t1", "t2"))]
            rows = rows.select("*", *tail).join(shorter.select(first.alias("t1"), last.alias("t2"), F.col("chance").alias("less")), ["t1", "t2"])
        at = lambda name, k: F.get(F.col(name), k)
        chance = F.transform(every, lambda k: F.when(at("total", k) > 0, (F.greatest(at("times", k) - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * at("kinds", k) * at("less", k)) / at("total", k)).otherwise(at("less", k)))
        shorter = rows.select("first", "last", chance.alias("chance")).checkpoint()
        chances.append(_store(shorter.withColumn("value", F.transform("chance", lambda p: F.log(p))), "value", f"{folder}/chances-{order}", part_rows))
        left = F.transform(every, lambda k: F.when(at("total", k) > 0, F.log(_DISCOUNT * at("kinds", k) / at("total", k))).otherwise(0.0))
        weights.append(_store(contexts.select(F.col("c1").alias("first"), F.col("c2").alias("last"), left.alias("value")), "value", f"{folder}/weights-{order}", part_rows))
    return chances, weights


def language_of(model: LanguageModel, text: Column, least: float = 0.0) -> Column:
    """(lang, score) of each text: the language whose model needs the fewest nats
    per character, and the calibrated chance that it is right. Texts below `least`
    get `und`; null texts and texts without letters `und` and 0."""

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, score = model.identify(texts, least)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return identify(text)


def train_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", calibration_share: int = 20,
                    part_rows: int = 2_000_000) -> LanguageModel:
    """Learn every non-null value of `lang_col` from all texts that have one.

    One text in `calibration_share`, chosen by its hash, serves to calibrate the
    certainty only. The model holds every sequence of the others, in files of about
    `part_rows` sequences in the shared folder, which must last as long as the model
    is used. Without any text to learn from, training fails with a ValueError."""
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    tested = F.pmod(F.xxhash64("text"), F.lit(calibration_share)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start, texts in chunks(batch.column("text"), _CHUNK_BYTES):
                codes, text = _sequences(texts)
                names, lang = np.unique(np.array(batch.column("lang").slice(start, len(texts)).to_pylist(), dtype=object), return_inverse=True)
                for k, name in enumerate(names):
                    own = codes[lang[text] == k]
                    found, times = _merged(own, np.ones(len(own)))
                    old = seen.get(name, (found[:0], times[:0]))
                    seen[name] = _merged(np.concatenate([old[0], found]), np.concatenate([old[1], times]))
                for name in [n for n, s in seen.items() if len(s[0]) > 1_000_000]:
                    yield _counts(name, *seen.pop(name))
        for name, found in seen.items():
            yield _counts(name, *found)

    counted = known.where(~tested).mapInArrow(count, "lang string, first long, last long, times long").groupBy("lang", "first", "last").agg(F.sum("times").alias("times")).checkpoint()
    names = sorted(r[0] for r in counted.select("lang").distinct().collect())
    if not names:
        raise ValueError("no text with a language to learn from")
    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "number int, lang string")
    numbered = counted.join(F.broadcast(numbers), "lang").select(F.col("number").alias("lang"), "first", "last", "times")
    folder = work_dir(docs.sparkSession, "languages", uuid.uuid4().hex)
    model = LanguageModel(names, *_kneser_ney(numbered, len(names), folder, part_rows), Calibration(np.zeros(1), np.ones(1)))
    edges = np.concatenate([[0], np.geomspace(1e-4, 4, 60)])

    def outcomes(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        entropy = model.cross_entropies(batch.column("text"))
        some = ~np.isnan(entropy[:, 0])
        entropy, truth = entropy[some], np.array(batch.column("lang").to_pylist(), dtype=object)[some]
        right = np.array(names, dtype=object)[np.argmin(entropy, axis=1)] == truth
        at = np.searchsorted(edges, _lead(entropy), side="right") - 1
        return {"outcomes": np.stack([np.bincount(at, right, len(edges)), np.bincount(at, minlength=len(edges))])}

    found = sum_arrays(known.where(tested), outcomes).get("outcomes")
    if found is None:
        return model
    return LanguageModel(names, model.chances, model.weights, isotonic(edges, *found))
