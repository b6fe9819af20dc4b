"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is a chain of text blocks, each labelled as main text or not. A block is
described by the tags around it, the words of their class, id and role, and by the
length, links and marks of its text. The field is trained on pages whose main text
is known and labels the blocks of other pages by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav noscript ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Code, controls of forms, drawings and other documents. All other text is judged.
_UNSEEN = frozenset("script style template textarea select iframe svg".split())
#: Tags that end an open one of the same kind, up to the container in which it stands.
_SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


@dataclass
class Block:
    """White-space normalised text with the features that describe it."""

    text: str
    features: frozenset[str]


class _Blocks(HTMLParser):
    """Collects the text blocks of a page in order. Unclosed and stray tags are
    tolerated; comments, scripts and other unseen content are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self._text: list[str] = []
        self._linked = self._unseen = self._links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            tag = next((t for t, _ in reversed(self._open) if t in _BLOCK), "")
            self.blocks.append(Block(text, self._open[-1][1] | {f"tag {tag}"} | _text_features(text, self._linked)))
        self._text, self._linked = [], 0

    def _close(self, depth: int) -> None:
        for tag, _ in self._open[depth:]:
            self._unseen -= tag in _UNSEEN
            self._links -= tag == "a"
        del self._open[depth:]

    def _close_open(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                return self._close(depth)
            if self._open[depth][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK and not self._unseen:
            self._end_block()
            self._close_open({"p"}, {"td", "th", "table", "button"})
        if tag in _SIBLINGS:
            self._close_open({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, _SIBLINGS[tag])
        if tag in _VOID:
            self._text.append(" ")
            return
        around = self._open[-1][1]
        own = {f"in {tag}"} | {f"word {w}" for k, v in attrs if k in ("class", "id", "role") and v for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", v).lower())}
        self._open.append((tag, around if own <= around else around | own))
        self._unseen += tag in _UNSEEN
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas, and what they hold, can end where they begin.
        if self._open[-1][0] == tag and any(t in ("svg", "math") for t, _ in self._open):
            self._close(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        depth = next((d for d in range(len(self._open) - 1, 0, -1) if self._open[d][0] == tag), 0)
        # A title or paragraph inside of a drawing ends no block around it.
        if tag in _BLOCK and not (self._unseen and any(t in _UNSEEN for t, _ in self._open[:depth])):
            self._end_block()
        if depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            self._linked += len(data) if self._links else 0


def _text_features(text: str, linked: int) -> set[str]:
    words = text.count(" ") + 1
    return {
        f"words {min(words.bit_length(), 7)}", f"linked {min(3 * linked // len(text), 3)}",
        f"ends {text[-1] in '.!?…:;'}", f"notice {'©' in text or 'copyright' in text[:200].lower()}",
    }


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page, the last one even if the page breaks off in it."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


@dataclass(frozen=True)
class MainTextModel:
    """Weights of each feature for main text against other text, and of each step
    from one label to the next."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """Most likely labels of all blocks together."""
        (stay_out, enter), (leave, stay_in) = self.steps
        out, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            gain = self.weights.get("", 0.0) + sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_main = (main + leave > out + stay_out, main + stay_in >= out + enter)
                back.append(from_main)
                out, main = max(main + leave, out + stay_out), max(main + stay_in, out + enter)
            main += gain
        label, found = main >= out, []
        for step in reversed([(False, False), *back] if blocks else []):
            found.append(label)
            label = step[label]
        return found[::-1]

    def extract(self, html: str | None) -> str:
        """The main text, one line per block; empty for a null or textless page."""
        blocks = text_blocks(html or "")
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def train_main_text(pages: Iterable[tuple[str, set[str]]], rounds: int = 300, penalty: float = 0.002) -> MainTextModel:
    """Fit the field to pages given as (html, texts of their main blocks), by
    gradient steps on the penalised likelihood of all label sequences."""
    chains = [(b, np.array([x.text in main for x in b], dtype=int)) for html, main in pages if (b := text_blocks(html))]
    if not chains:
        raise ValueError("no page to learn from")
    names = ["", *sorted({f for blocks, _ in chains for b in blocks for f in b.features})]
    index = {f: i for i, f in enumerate(names)}
    longest = max(len(b) for b, _ in chains)
    x = np.zeros((len(chains), longest, len(names)), dtype=np.float32)
    y, there = np.zeros((len(chains), longest), dtype=int), np.zeros((len(chains), longest), dtype=bool)
    for row, (blocks, labels) in enumerate(chains):
        y[row, : len(labels)], there[row, : len(labels)] = labels, True
        for t, block in enumerate(blocks):
            x[row, t, [0, *[index[f] for f in block.features]]] = 1
    pair = there[:, 1:]
    seen = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    parts = [np.zeros(len(names)), np.zeros((2, 2))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, rounds + 1):
        chance, moves = _marginals(x @ parts[0], parts[1], there)
        gradients = [np.einsum("bt,btf->f", (y - chance) * there, x) / len(chains) - penalty * parts[0], (seen - moves) / len(chains) - penalty * parts[1]]
        for part, gradient, (mean, square) in zip(parts, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            part += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return MainTextModel({n: float(w) for n, w in zip(names, parts[0])}, tuple(tuple(map(float, row)) for row in parts[1]))


def _marginals(gain: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text for each block, and expected number of each step, by the
    forward-backward algorithm over all chains at once."""
    pages, longest = gain.shape
    node = np.stack([np.zeros_like(gain), gain], axis=2)
    ahead, behind = node.copy(), np.zeros((pages, longest, 2))
    for t in range(1, longest):
        into = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + node[:, t]
        ahead[:, t] = np.where(there[:, t, None], into, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        onward = np.logaddexp.reduce(steps + (node[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(there[:, t + 1, None], onward, 0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
    joint = ahead[:, :-1, :, None] + steps + (node + behind)[:, 1:, None, :] - total[:, None, None, None]
    return chance, np.where(there[:, 1:, None, None], np.exp(np.minimum(joint, 0)), 0).sum(axis=(0, 1))


def main_text(model: MainTextModel, html: Column) -> Column:
    """Main text of each page: its blocks in page order, one per line, with
    character references decoded and white space within a block made one blank."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(p.as_py()) for p in pages], pa.string())

    return extract(html)
