"""Finds credentials in texts: by fixed patterns, and by a small character
convolutional network that judges every long run of key-like characters in its
context.

The network is trained on all of the patterns' own findings in such runs, all that no
pattern matches there, and random keys put in the place of real runs, so that it also
knows formats without a pattern. It judges what the patterns leave of each run, adds
findings and never removes any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.calibration import Calibration, isotonic
from portflow.llm.hashing import chunks, spans, text_buffers
from portflow.llm.sums import sum_arrays

#: Kinds of findings in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_VALUE = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_KEY_BYTES = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-"))
_SHORTEST = 16
#: Bytes of text whose findings and windows are held at once.
_SLICE_BYTES = 1 << 20

_CONTEXT, _INSIDE, _WIDTH, _FILTERS = 16, 48, 5, 24
_LENGTH = 2 * _CONTEXT + _INSIDE

Finding = tuple[int, int, int]


def _runs(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Text, first character and end of every run of at least 16 key characters."""
    for start, part in chunks(texts):
        raw, bounds = text_buffers(part)
        begin, end = spans(_KEY_BYTES[raw], bounds)
        long = end - begin >= _SHORTEST
        begin, end = begin[long], end[long]
        of = np.searchsorted(bounds, begin, side="right") - 1
        for text in np.unique(of):
            own = of == text
            whole = raw[bounds[text] : bounds[text + 1]]
            # Continuation bytes belong to the character before them.
            chars = np.cumsum((whole & 0xC0) != 0x80)
            for b, e in zip(begin[own] - bounds[text], end[own] - bounds[text]):
                first = int(chars[b]) - 1
                yield start + int(text), first, first + int(e - b)


def _with_runs(texts: pa.Array) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Each text with its long runs of key characters."""
    runs: dict[int, list[tuple[int, int]]] = {}
    for i, a, b in _runs(texts):
        runs.setdefault(i, []).append((a, b))
    for i, value in enumerate(texts):
        yield value.as_py() or "", runs.get(i, [])


def _covered(found: list[Finding], a: int, b: int) -> list[tuple[int, int]]:
    """What each finding covers of a run."""
    return [(max(a, start), min(b, end)) for start, _, end in found if start < b and end > a]


def _uncovered(found: list[Finding], a: int, b: int) -> Iterator[tuple[int, int]]:
    """Parts of a run, of at least 16 characters, that no finding covers."""
    done = a
    for start, end in [*_covered(found, a, b), (b, b)]:
        if start - done >= _SHORTEST:
            yield done, start
        done = max(done, end)


def pattern_findings(text: str, runs: list[tuple[int, int]]) -> list[Finding]:
    """(start, kind, end) of what the patterns find, `runs` being the text's long
    runs of key characters, which hold every long enough key."""
    found = []
    if _VALUE.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    for a, b in runs:
        found += [(a + m.start(), 1, a + m.end()) for m in _ACCESS.finditer(text[a:b]) if len(m[0]) >= 16]
        found += [(a + m.start(), 2, a + m.end()) for m in _HEX.finditer(text[a:b]) if len(m[0]) >= 32]
    return sorted(found)


def _windows(text: str, a: int, b: int, run: tuple[int, int]) -> list[bytes]:
    """Part of a run in the run's context, as bytes of equal length; a long part in
    several overlapping pieces."""
    out = []
    before, after = text[max(0, run[0] - _CONTEXT) : run[0]], text[run[1] : run[1] + _CONTEXT]
    for start in range(a, max(b - _INSIDE // 2, a + 1), _INSIDE // 2):
        piece = text[start : min(b, start + _INSIDE)]
        out.append((before.rjust(_CONTEXT, "\n") + piece.ljust(_INSIDE, "\n") + after.ljust(_CONTEXT, "\n")).encode("ascii", "replace"))
    return out


@dataclass
class _Network:
    """One convolution over characters, the maximum of each filter over the run and
    over its context, and a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> "_Network":
        return cls(rng.normal(0, 0.2, (_WIDTH, 128, _FILTERS)), np.zeros(_FILTERS), rng.normal(0, 0.2, 2 * _FILTERS + 1))

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = _LENGTH - _WIDTH + 1
        maps = sum(self.kernel[k][windows[:, k : k + size]] for k in range(_WIDTH)) + self.bias
        inside = np.zeros(size, dtype=bool)
        inside[_CONTEXT : _CONTEXT + _INSIDE - _WIDTH + 1] = True
        peaks = [np.where(part[None, :, None], maps, -np.inf).argmax(axis=1) for part in (inside, ~inside)]
        at = np.stack(peaks, axis=1)
        top = np.maximum(np.take_along_axis(maps, at, axis=1), 0).reshape(len(windows), -1)
        logit = np.column_stack([top, np.ones(len(top))]) @ self.output
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), top, at

    def train(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, steps: int, batch: int = 128) -> None:
        """Adam on the mean logistic loss, in shuffled passes over the windows."""
        passes = -(-steps * batch // len(windows))
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(passes)])
        parts = [self.kernel, self.bias, self.output]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        for step in range(1, steps + 1):
            rows = order[(step - 1) * batch : step * batch]
            chance, top, at = self.forward(windows[rows])
            error = (chance - labels[rows]) / batch
            back = (error[:, None] * self.output[:-1] * (top > 0)).reshape(batch, 2, _FILTERS)
            kernel = np.zeros_like(self.kernel)
            for k in range(_WIDTH):
                chars = np.take_along_axis(windows[rows][:, :, None], at + k, axis=1)
                np.add.at(kernel[k], (chars, np.arange(_FILTERS)), back)
            gradients = [kernel, back.sum(axis=(0, 1)), np.append(top.T @ error, error.sum())]
            for part, gradient, (mean, square) in zip(parts, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                part -= 0.004 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


@dataclass(frozen=True)
class SecretModel:
    """Trained judge of runs, its calibration, the chance from which it reports, and
    the share of keys among the calibration runs that it reports."""

    network: _Network
    calibration: Calibration
    threshold: float
    precision: float

    def chances(self, windows: list[list[bytes]]) -> np.ndarray:
        """Calibrated chance of each run, the highest of its pieces."""
        if not windows:
            return np.zeros(0)
        flat = np.frombuffer(b"".join(w for run in windows for w in run), np.uint8).reshape(-1, _LENGTH)
        raw = np.concatenate([self.network.forward(flat[i : i + 256])[0] for i in range(0, len(flat), 256)])
        first = np.cumsum([0, *[len(run) for run in windows[:-1]]])
        return self.calibration(np.maximum.reduceat(raw, first))

    def findings(self, texts: pa.Array) -> list[list[Finding]]:
        """(start, kind, end) of everything found in each text, in order."""
        return [found for _, part in chunks(texts, _SLICE_BYTES) for found in self._findings(part)]

    def _findings(self, texts: pa.Array) -> list[list[Finding]]:
        found, parts, windows = [], [], []
        for i, (text, runs) in enumerate(_with_runs(texts)):
            found.append(pattern_findings(text, runs))
            for run in runs:
                for a, b in _uncovered(found[i], *run):
                    parts.append((i, a, b))
                    windows.append(_windows(text, a, b, run))
        for (i, a, b), chance in zip(parts, self.chances(windows)):
            if chance >= self.threshold:
                found[i].append((a, 3, b))
        return [sorted(f) for f in found]


_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = [np.frombuffer(a.encode(), np.uint8) for a in (
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + _DIGITS, _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "_-")]
_BLANKS = 250
#: Examples that one copy of the network learns from between two averages.
_SHARE = 9500
_ROUNDS = 4
_BINS, _FINE = 200, 50


def _run_of(alphabet: np.ndarray, least: int, most: int, frame: bytes, rng: np.random.Generator) -> bytes:
    """A window with a random run in the place of its own."""
    run = alphabet[rng.integers(0, len(alphabet), rng.integers(least, most))].tobytes()
    return frame[:_CONTEXT] + run[:_INSIDE].ljust(_INSIDE, b"\n") + frame[-_CONTEXT:]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window and, for those that no pattern matches, also its upper-case form,
    two made-up keys in common alphabets and lengths, and now and then a long number in
    its place, each in one of two halves. The same window always gives the same."""
    for batch in batches:
        windows, keys, halves = [], [], []
        for window, key, seed in zip(*(batch.column(c).to_pylist() for c in ("window", "key", "seed"))):
            rng = np.random.default_rng(seed)
            own = [(window, float(key))] if key is not None else []
            if key is False:
                own.append((window.upper(), 0.0))
            if not key:
                own += [(_run_of(_ALPHABETS[rng.integers(len(_ALPHABETS))], 20, 65, window, rng), 1.0) for _ in range(2)]
                if rng.random() < 0.2:
                    own.append((_run_of(_ALPHABETS[0][:10], 16, 24, window, rng), 0.0))
            windows += [w for w, _ in own]
            keys += [k for _, k in own]
            halves += rng.integers(2, size=len(own)).tolist()
        yield pa.record_batch({"window": pa.array(windows, pa.binary()), "key": pa.array(keys, pa.float64()), "half": pa.array(halves, pa.int32())})


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, labels and halves of examples."""
    windows = np.frombuffer(b"".join(batch.column("window").to_pylist()), np.uint8).reshape(-1, _LENGTH)
    return windows, batch.column("key").to_numpy(), batch.column("half").to_numpy()


def train_secrets(docs: DataFrame, text_col: str = "text", recall: float = 0.98, steps: int = 600, seed: int = 8) -> SecretModel:
    """Train on every different part of a run in `docs` that it could be asked to judge,
    in all its pieces, whether a pattern finds it or not, and on made-up keys in their
    places.

    Copies of the network learn side by side, each from its share of the examples, and
    are averaged in every round; a copy takes at least `steps` steps in all and sees its
    whole share each round. All examples also calibrate it: two more networks learn from
    one half each and judge the other, which they have not seen. The network reports from
    the highest chance at which `recall` of all keys are still found, however many other
    runs that reports; `precision` of the model tells. Without any text it learns from
    the made-up keys alone."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for _, part in chunks(batch.column(0), _SLICE_BYTES)):
            windows, keys = [], []
            for text, runs in _with_runs(texts):
                found = pattern_findings(text, runs)
                for run in runs:
                    known = [(a, b) for a, b in _covered(found, *run) if b - a >= _SHORTEST]
                    for key, parts in ((True, known), (False, _uncovered(found, *run))):
                        pieces = [piece for a, b in parts for piece in _windows(text, a, b, run)]
                        windows += pieces
                        keys += [key] * len(pieces)
            yield pa.record_batch({"window": pa.array(windows, pa.binary()), "key": pa.array(keys, pa.bool_())})

    runs = docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(labelled, "window binary, key boolean").distinct()
    blanks = docs.sparkSession.range(0, _BLANKS, 1, 1).select(F.lit(b"\n" * _LENGTH).alias("window"), F.lit(None).cast("boolean").alias("key"), F.col("id").alias("seed"))
    seeded = runs.withColumn("seed", F.shiftrightunsigned(F.xxhash64("window"), 1)).union(blanks)
    examples = seeded.mapInArrow(_examples, "window binary, key double, half int").checkpoint()
    examples = examples.repartition(-(-examples.count() // _SHARE)).checkpoint()
    networks = [_Network.new(np.random.default_rng(seed))] * 3
    for number in range(_ROUNDS):
        networks = _next_round(networks, examples, steps // _ROUNDS, seed + number)

    def bins(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        windows, keys, halves = _arrays(batch)
        raw = np.zeros(len(windows))
        for half, network in enumerate(networks[:2]):
            rows = np.flatnonzero(halves == half)
            for i in range(0, len(rows), 256):
                raw[rows[i : i + 256]] = network.forward(windows[rows[i : i + 256]])[0]
        at = np.minimum((raw * _BINS * _FINE).astype(int), _BINS * _FINE - 1)
        return {"bins": np.stack([np.bincount(at, w, _BINS * _FINE) for w in (keys, np.ones(len(at)))])}

    keys, rows = sum_arrays(examples, bins)["bins"]
    calibration = isotonic((np.arange(_BINS) + 0.5) / _BINS, keys.reshape(_BINS, _FINE).sum(1), rows.reshape(_BINS, _FINE).sum(1))
    chance = calibration(np.arange(_BINS * _FINE) / (_BINS * _FINE))
    threshold = float(chance[np.flatnonzero(keys[::-1].cumsum()[::-1] >= recall * keys.sum())[-1]])
    reported = chance >= threshold
    return SecretModel(networks[2], calibration, threshold, float(keys[reported].sum() / rows[reported].sum()))


def _next_round(networks: list[_Network], examples: DataFrame, steps: int, seed: int) -> list[_Network]:
    """For each network the average of copies that each learned from one share of the
    examples: the first two from all but the half that they judge, the last from all."""

    def learn(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        windows, keys, halves = _arrays(batch)
        learned = {}
        for number, network in enumerate(networks):
            own = halves != number
            if n := int(own.sum()):
                copy = _Network(network.kernel.copy(), network.bias.copy(), network.output.copy())
                copy.train(windows[own], keys[own], np.random.default_rng(seed), max(steps, -(-n // 128)))
                learned |= {f"rows {number}": np.array([n]), **{f"{name} {number}": n * part for name, part in vars(copy).items()}}
        return learned

    sums = sum_arrays(examples, learn)
    return [_Network(*(sums[f"{name} {i}"] / sums[f"rows {i}"][0] for name in ("kernel", "bias", "output"))) for i in range(len(networks))]


def secrets_in(model: SecretModel, text: Column) -> Column:
    """Array of (kind, start, end) for each text, in characters, end exclusive, by
    start and then kind. Null and empty texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in model.findings(texts)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def without_secrets(model: SecretModel, text: Column, mark: str = "[secret]") -> Column:
    """Each text with every finding replaced by `mark`; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        def redacted(value: str, found: list[Finding]) -> str:
            parts, done = [], 0
            for a, _, b in found:
                if a >= done:
                    parts += [value[done:a], mark]
                done = max(done, b)
            return "".join([*parts, value[done:]])

        return pa.array((redacted(t.as_py(), found) if found else t for t, found in zip(texts, model.findings(texts))), pa.string())

    return redact(text)
