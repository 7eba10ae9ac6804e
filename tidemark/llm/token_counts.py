"""Token counts of texts by a compiled tokenizer.

A byte-pair tokenizer with word ends is compiled into two deterministic
transducers. The first reads characters and marks where pieces begin. A text is
cut into chunks of equal length; each chunk's map from entering to leaving state
is worked out for all chunks at once, and a parallel prefix scan composes the
maps, which gives the state in which each chunk begins. The second reads the
bytes of a piece; its transitions carry the number of tokens that the byte adds.
Its states are compiled when first reached.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: characters of one chunk, and of the texts read at once
CHUNK, BLOCK = 256, 1 << 21
#: transitions and counted pieces kept in memory; beyond, both are compiled anew
MAX_KEPT = 500_000
#: the pattern whose matches are pieces
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Kinds of characters and states between them. A piece begins at the next
# character after BORDER; the last three states wait for a contraction's end.
SPACE, LETTER, NUMBER, SYMBOL, APOSTROPHE, STMD, R_OR_V, E, L, UNKNOWN = range(10)
BORDER, LETTERS, SYMBOLS, QUOTE, QUOTE_RV, QUOTE_L = range(6)
_STATES = 6
#: what a transition marks: a piece begins at this character, or at the one before
HERE, BEFORE = 1, 2


def _move(state: int, kind: int) -> tuple[int, int]:
    """The next state and the marks of one character."""
    letter = kind in (LETTER, STMD, R_OR_V, E, L)
    symbol = kind in (SYMBOL, APOSTROPHE)
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return BORDER, 0
        state, marks = _move(LETTERS, kind)
        return state, marks | BEFORE
    if state == QUOTE and kind in (STMD, R_OR_V, L):
        return {STMD: BORDER, R_OR_V: QUOTE_RV, L: QUOTE_L}[kind], 0
    if (state == LETTERS and letter) or (state in (SYMBOLS, QUOTE) and symbol):
        return (LETTERS if letter else SYMBOLS), 0
    if kind == SPACE:
        return BORDER, 0
    if letter:
        return LETTERS, HERE
    return {NUMBER: BORDER, SYMBOL: SYMBOLS, APOSTROPHE: QUOTE}[kind], HERE


class Splitter:
    """Finds the pieces of normalized text."""

    def __init__(self, tokenizer: Tokenizer):
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        moves = [_move(s, k) for k in range(UNKNOWN) for s in range(_STATES)]
        self.next = np.array([m[0] for m in moves], np.uint8)
        self.marks = np.array([m[1] for m in moves], np.uint8)
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        for kind, letters in ((APOSTROPHE, "'"), (STMD, "stmd"), (R_OR_V, "rv"), (E, "e"), (L, "l")):
            self.kinds[[ord(c) for c in letters]] = kind

    def _kind(self, char: str) -> int:
        """The tokenizer itself tells what a character is, by what it joins."""
        if not self.cut(char):
            return SPACE
        if len(self.cut(f"a{char}")) == 1:
            return LETTER
        return SYMBOL if len(self.cut(f"!{char}")) == 1 else NUMBER

    def pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one character of every piece; ``text`` ends in a space."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self.kinds[codes]
        if (kinds == UNKNOWN).any():
            for code in np.unique(codes[kinds == UNKNOWN]):
                self.kinds[code] = self._kind(chr(code))
            kinds = self.kinds[codes]
        rows = -(-len(codes) // CHUNK)
        chunks = np.full(rows * CHUNK, SPACE, np.uint8)
        chunks[: len(codes)] = kinds
        steps = np.ascontiguousarray(chunks.reshape(rows, CHUNK).T) * np.uint8(_STATES)

        maps = np.tile(np.arange(_STATES, dtype=np.uint8), (rows, 1))
        for step in steps:
            maps = self.next[step[:, None] + maps]
        reach = 1
        while reach < rows:  # afterwards, row i maps the state before the text to that after chunk i
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
            reach *= 2

        state = np.concatenate(([BORDER], maps[:-1, BORDER])).astype(np.uint8)
        marks = np.empty((CHUNK, rows), np.uint8)
        for at, step in enumerate(steps):
            move = step + state
            marks[at], state = self.marks[move], self.next[move]
        marks = np.ascontiguousarray(marks.T).reshape(-1)[: len(codes)]
        begins = (marks & HERE).astype(bool)
        begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
        borders = np.flatnonzero(begins | (kinds == SPACE))
        first = np.flatnonzero(begins[borders])
        return borders[first], borders[first + 1]


class PieceCounter:
    """Counts the tokens of a piece, byte by byte.

    While a piece is read, its tokens so far are known for every prefix, and a
    state holds those prefixes after which a longer token may still begin: the
    bytes read since, the token before them, and how many tokens fewer than now
    they have. Two tokens may stand side by side only if no merge across their
    border comes first.
    """

    def __init__(self, model: dict):
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        self.edges: tuple[dict, dict] = {}, {}
        # a merged token counts only if its text is in fact merged to it
        self.tokens = {t for t in model["vocab"] if t not in self.parts or self.meet(*self.parts[t]) == self.made[t]}
        self.begun = {t.removesuffix("</w>")[:n] for t in self.tokens for n in range(1, len(t))}
        self.counts: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.kept = 0
        self.start = self._state((("", None, 0),))

    def _state(self, live: tuple) -> dict:
        """Transitions by symbol, each a next state and the tokens added; what is live is under None."""
        return self.states.setdefault(live, {None: live})

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that lie at one end of a token as it is merged, each with the rank
        that ends it, from the first to the token itself."""
        known = self.edges[side]
        if token not in known:
            out, part, until = [], token, math.inf
            while part is not None:
                out.append((part, until))
                until = self.made.get(part, -1)
                part = self.parts[part][side] if part in self.parts else None
            known[token] = out[::-1]
        return known[token]

    def meet(self, left: str, right: str) -> float:
        """Rank of the first merge across the border between two tokens, else infinity."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.merges.get((x, y), math.inf)
            if rank < x_ends and rank <= y_ends:  # equal merges go from left to right
                return rank
            if x_ends == y_ends == math.inf:
                return rank
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _read(self, live: tuple, symbol: str) -> tuple[str, int]:
        """The last token after one more symbol, and by how many the tokens change."""
        for read, before, fewer in live:
            token = read + symbol
            if token in self.tokens and (before is None or self.meet(before, token) == math.inf):
                return token, 1 - fewer
        raise ValueError(f"no token ends with {symbol!r}")

    def _compile(self, state: dict, symbol: str) -> tuple[dict | None, int]:
        live = state[None]
        last, added = self._read(live, symbol)
        following = None
        if not symbol.endswith("</w>"):
            kept = [(r + symbol, b, f + added) for r, b, f in live if r + symbol in self.begun]
            following = self._state((*kept, ("", last, 0)))
        self.kept += 1
        state[symbol] = following, added
        return state[symbol]

    def count(self, piece: str) -> int:
        """Tokens of a piece, given as one symbol a byte."""
        if self.kept > MAX_KEPT:
            self._restart()
        state, total = self.start, 0
        for symbol in piece[:-1]:
            state, added = state.get(symbol) or self._compile(state, symbol)
            total += added
        last = piece[-1] + "</w>"
        return total + (state.get(last) or self._compile(state, last))[1]


def _byte_symbols() -> dict[int, str]:
    """One visible character for each byte: its own in Latin-1 if visible, else the next from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(visible)))}


class TokenCounter:
    """Counts the tokens of many texts; ``source`` is the content of a tokenizer file."""

    @classmethod
    def of_worker(cls, source: str) -> TokenCounter:
        """The counter of this worker process, whose tasks share what is compiled."""
        if cls.__dict__.get("_latest", ("",))[0] != source:
            cls._latest = source, cls(source)
        return cls._latest[1]

    def __init__(self, source: str):
        tokenizer, spec = Tokenizer.from_str(source), json.loads(source)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if PIECES not in [s.get("pattern", {}).get("Regex") for s in steps] or spec["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("only byte-pair tokenizers with word ends can be compiled")
        self.normalize = tokenizer.normalizer.normalize_str
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.splitter, self.counter = Splitter(tokenizer), PieceCounter(spec["model"])
        self.symbols = _byte_symbols()

    def _plain(self, text: str) -> tuple[str, int]:
        """Normalized text without special tokens, and the number of those."""
        found = 0
        for token in self.special:
            if token in text:
                found += text.count(token)
                text = text.replace(token, "\n")
        return (text.lower() if text.isascii() else self.normalize(text)), found

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        known = self.counter.counts
        if len(known) > MAX_KEPT:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self.counter.count(piece.encode().decode("latin-1").translate(self.symbols))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; NULL has none."""
        totals, block, owners, size = np.zeros(len(texts), np.int64), [], [], 0

        def finish() -> None:
            joined = " ".join(block) + " "
            first, last = self.splitter.pieces(joined)
            counts = self._count_pieces([joined[a:b] for a, b in zip(first.tolist(), last.tolist())])
            ends = np.cumsum([len(part) + 1 for part in block])
            np.add.at(totals, np.array(owners)[np.searchsorted(ends, first, side="right")], counts)

        for i, text in enumerate(texts):
            plain, totals[i] = self._plain(text or "")
            for part in _parts(plain):
                block.append(part)
                owners.append(i)
                size += len(part)
                if size >= BLOCK:
                    finish()
                    block, owners, size = [], [], 0
        if block:
            finish()
        return totals


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``BLOCK`` characters, cut at spaces where it has any."""
    while len(text) > BLOCK and (at := text.find(" ", BLOCK)) >= 0:
        yield text[:at]
        text = text[at + 1 :]
    yield text


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, as ``tokenizer`` cuts it.

    ``tokenizer`` is a file of the ``tokenizers`` library, read where the job
    starts. Special tokens inside a text count as one; none are added. A NULL or
    empty text has no token. Repeated rows are counted alike, other columns stay
    as they are, and an empty table stays empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter.of_worker(source.value)
        for texts in parts:
            yield pa.array(counter.count(texts.to_pylist()))

    return docs.withColumn(name, count(F.col(text_col)))
