"""Token ids of many texts, each distinct word encoded once.

The tokenizer drops white space and never joins what it separates, so the ids
of a text are the ids of its words, one after another. Most words recur;
looking them up is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
from itertools import compress, islice
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.words import words_of

#: distinct words kept in memory by one worker
MAX_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a word-end tokenizer file (``tokenizers`` library)."""

    @classmethod
    def of_worker(cls, path: str) -> WordEncoder:
        """The encoder of this worker process: the tasks that it runs one after
        another share the words they have met. It is kept on the class, which a
        worker defines once for all tasks that bring it along."""
        if cls.__dict__.get("_latest", ("",))[0] != path:
            cls._latest = path, cls(path)
        return cls._latest[1]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4") for f in found]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only are encoded many at a time and cut at word ends."""
        runs = [words[i : i + 100] for i in range(0, len(words), 100)]
        for run, ids in zip(runs, self._encode([" ".join(r) for r in runs])):
            ends = ((np.flatnonzero(self.is_end[ids]) + 1) * 4).tolist()
            if len(ends) == len(run):
                data = ids.tobytes()
                self.ids.update(zip(run, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                self._learn_whole(run)

    def _learn_whole(self, words: list[str]) -> None:
        self.ids.update(zip(words, (ids.tobytes() for ids in self._encode(words))))

    def _learn(self, words: list[str]) -> None:
        """Letters and the ASCII punctuation after them are never joined, so each
        is encoded alone."""
        stems = [w.rstrip(punctuation) for w in words]
        lettered = [*map(str.isalpha, stems)]
        split = [(w, s) for w, s in zip(compress(words, lettered), compress(stems, lettered)) if w != s]
        self._learn_letters([*{s for s in compress(stems, lettered) if s not in self.ids}])
        whole = [w for w, a in zip(words, lettered) if not a]
        endings = {w[len(s) :] for w, s in split}
        self._learn_whole(whole + [e for e in endings if e not in self.ids])
        for word, stem in split:
            self.ids[word] = self.ids[stem] + self.ids[word[len(stem) :]]

    def encode(self, texts: pa.Array | list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; NULL is empty."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.binary()).cast(pa.string())
        words, sizes = words_of(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.ids.get, distinct)]
        if new := [i for i, f in enumerate(found) if f is None]:
            if len(self.ids) + len(new) > MAX_WORDS:
                # the words met first are mostly the common ones
                self.ids = dict(islice(self.ids.items(), MAX_WORDS // 4))
            unknown = [distinct[i] for i in new]
            self._learn(unknown)
            for i, word in zip(new, unknown):
                found[i] = self.ids[word]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.append(0, np.cumsum(sizes))].tolist() if len(ids) else [0] * (len(sizes) + 1)
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
