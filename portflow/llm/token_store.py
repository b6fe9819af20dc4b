"""Writes texts as token ids to binary files that give quick access to single
documents, and reads them back.

A store is a folder with files of documents, whose ids grow within each file and in
the order of the files' names, and a zstandard dictionary trained on the id arrays of some of them. All
numbers are little-endian. A part is

    8 bytes       "TOKENS01"
    32 bytes      SHA-256 of the dictionary that its frames need (zeros: none)
    8 bytes       number of documents n
    n x 8 bytes   document ids, then n bytes: 0 where the id is missing
    n x 8 bytes   number of tokens of each document
    (n+1) x 8     offset of each frame in the file, and the end of the last
    frames        each document's ids as 32-bit unsigned integers, compressed alone
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm.hashing import chunks, text_buffers, word_spans
from portflow.llm.ordering import in_id_order

_MAGIC = b"TOKENS01"
_DICTIONARY = "ids.dictionary"
_ENCODED_AT_ONCE = 20_000


@dataclass
class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that treat white space as a mere separator. Words are found
    again by a 64-bit hash; beyond `most_words` the memory starts anew."""

    tokenizer_file: str
    most_words: int = 1_000_000
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(self.tokenizer_file)
        special = [(t.content, i) for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special]
        self._mark, self._mark_id = special[-1] if special else ("", -1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has. A special token between the
        words lets them be encoded as one text, which takes half the time."""
        if self._mark:
            ids = np.array(self._tokenizer.encode_batch_fast([self._mark.join([*words, ""])], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(ids == self._mark_id)
            if len(ends) == len(words):
                return ids[ids != self._mark_id], np.diff(ends, prepend=-1) - 1
        # There is no such token, or a text has its name in it.
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for f in found for i in f], dtype=np.uint32), np.array([len(f) for f in found], dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.known) > self.most_words:
            self.known, self.starts, self.sizes, self.ids = self.known[:0], self.starts[:0], self.sizes[:0], self.ids[:0]
        found = [self._encode_words(words[i : i + _ENCODED_AT_ONCE]) for i in range(0, len(words), _ENCODED_AT_ONCE)]
        ids, sizes = [self.ids, *(i for i, _ in found)], np.concatenate([n for _, n in found])
        at = np.searchsorted(self.known, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; none for null and blank ones."""
        for _, part in chunks(texts, 1 << 20):
            hashes, first, begin, end = word_spans(part)
            distinct, where, at = np.unique(hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != distinct[inside]
            if len(self.known) > self.most_words:
                new[:] = True
            if new.any():
                raw = text_buffers(part)[0].tobytes()
                self._learn(distinct[new], [raw[begin[i] : end[i]].decode() for i in where[new]])
                place = np.searchsorted(self.known, distinct)
            place = place[at]
            sizes = self.sizes[place]
            ends = np.cumsum(sizes)
            flat = self.ids[np.repeat(self.starts[place] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            bounds = np.concatenate([[0], ends])[first]
            yield from (flat[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for a file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def token_count(tokenizer_file: str, text: Column) -> Column:
    """Number of tokens of each text, with one more to end it."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) + 1 for ids in encoder(tokenizer_file).encode(texts)], pa.int64())

    return count(text)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _put(uri: str, content: bytes) -> None:
    """Write a whole file, then give it its name: a repeated task changes nothing."""
    files, path = _open(uri)
    part = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(content)
    files.move(part, path)


def _train_dictionary(docs: DataFrame, text_col: str, tokenizer_file: str, end_id: int, samples: int, size: int) -> bytes:
    """A dictionary for frames of single documents, from about `samples` texts
    chosen by their hash; empty if they are too few to train one."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"ids": pa.array([_serialized(i, end_id) for i in encoder(tokenizer_file).encode(batch.column(0))], pa.binary())})

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    every = max(1, texts.count() // samples)
    chosen = texts.where((F.pmod(F.xxhash64("text"), F.lit(every)) == 0) & (F.length("text") < 20_000)).limit(2 * samples)
    found = [bytes(r[0]) for r in chosen.mapInArrow(arrays, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, found).as_bytes() if len(found) > 50 else b""
    except zstandard.ZstdError:
        return b""


def _serialized(ids: np.ndarray, end_id: int) -> bytes:
    return np.append(ids, end_id).astype("<u4").tobytes()


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                 part_bytes: int = 16 << 20, most_bytes: int = 64 << 20, dictionary_samples: int = 1000, dictionary_bytes: int = 64 << 10) -> None:
    """Write every row of `docs` to a new store in `folder`, a path or URI that all
    executors reach.

    Each document ends with `end_id`, which is all that null, empty and blank
    texts have. Repeated ids are written as often as they occur. No rows give one
    part without documents. A file is closed once its frames exceed `most_bytes`, so
    that tasks hold no more than that. The dictionary is trained on a bounded sample of
    documents; every document is written whole."""
    dictionary = _train_dictionary(docs, text_col, tokenizer_file, end_id, dictionary_samples, dictionary_bytes)
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    _put(f"{folder}/{_DICTIONARY}", dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        part, number, held, ids, counts, frames = 0, 0, 0, [], [], []
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py()
            names = batch.column("id").to_pylist()
            for name, tokens in zip(names, encoder(tokenizer_file).encode(batch.column("text"))):
                if held > most_bytes:
                    _put(_file(folder, part, number), _part(dictionary, ids, counts, frames))
                    number, held, ids, counts, frames = number + 1, 0, [], [], []
                ids.append(name)
                counts.append(len(tokens) + 1)
                frames.append(compressor.compress(_serialized(tokens, end_id)))
                held += len(frames[-1])
        if ids or part == 0:
            _put(_file(folder, part, number), _part(dictionary, ids, counts, frames))
        yield pa.record_batch({"part": pa.array([part], pa.int32())})

    in_id_order(docs, id_col, text_col, part_bytes).mapInArrow(write, "part int").count()


def _file(folder: str, part: int, number: int) -> str:
    """Where the file of a part's documents from the `number`th cut on lies."""
    return f"{folder}/part-{part << 16 | number:010d}.tokens"


def _part(dictionary: bytes, ids: list[int | None], counts: list[int], frames: list[bytes]) -> bytes:
    n = len(ids)
    head = _MAGIC + (hashlib.sha256(dictionary).digest() if dictionary else bytes(32)) + np.array([n], "<u8").tobytes()
    index = np.array([i or 0 for i in ids], "<i8").tobytes() + bytes(i is not None for i in ids) + np.array(counts, "<u8").tobytes()
    begin = len(head) + len(index) + 8 * (n + 1)
    offsets = begin + np.concatenate([[0], np.cumsum([len(f) for f in frames])])
    return b"".join([head, index, offsets.astype("<u8").tobytes(), *frames])


class TokenPart:
    """One file of a store: `ids`, `counts`, and any document's tokens by place."""

    def __init__(self, content: bytes, dictionary: bytes) -> None:
        if content[:8] != _MAGIC:
            raise ValueError("not a part of a token store")
        if content[8:40] != (hashlib.sha256(dictionary).digest() if dictionary else bytes(32)):
            raise ValueError("the part was written with another dictionary")
        n = int(np.frombuffer(content, "<u8", 1, 40)[0])
        known = np.frombuffer(content, np.uint8, n, 48 + 8 * n)
        self.ids = [int(i) if k else None for i, k in zip(np.frombuffer(content, "<i8", n, 48), known)]
        self.counts = np.frombuffer(content, "<u8", n, 48 + 9 * n).astype(np.int64)
        self._offsets = np.frombuffer(content, "<u8", n + 1, 48 + 17 * n).astype(np.int64)
        self._content = content
        self._reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()

    def tokens(self, place: int) -> np.ndarray:
        frame = self._content[self._offsets[place] : self._offsets[place + 1]]
        return np.frombuffer(self._reader.decompress(frame), "<u4")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(part, place, id, tokens) for every document of a store, `tokens` as the
    bytes of little-endian 32-bit ids."""
    files, path = _open(folder)
    with files.open_input_stream(f"{path}/{_DICTIONARY}") as stored:
        dictionary = stored.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                part = TokenPart(content.as_py(), dictionary)
                number = int(re.search(r"part-(\d+)\.tokens$", name)[1])
                for start in range(0, len(part.ids), 1000):
                    places = range(start, min(start + 1000, len(part.ids)))
                    yield pa.record_batch({
                        "part": pa.array([number] * len(places), pa.int32()), "place": pa.array(places, pa.int32()),
                        "id": pa.array(part.ids[places.start : places.stop], pa.int64()),
                        "tokens": pa.array([part.tokens(p).tobytes() for p in places], pa.binary())})

    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return stored.select("path", "content").mapInArrow(read, "part int, place int, id long, tokens binary")
