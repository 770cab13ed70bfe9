"""Token ids of whole texts from a public tokenizer file, as packed bytes."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 500_000
MARKS = b".,;:!?#$%&*|"
#: Stands between words that are encoded together; words that hold it are encoded alone.
BETWEEN = b"~"
SPACED = b" ~ "
# Spark already keeps all cores busy; more threads in each worker would only contend.
os.environ["TOKENIZERS_PARALLELISM"] = "false"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Numbered(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Marks(dict):
    """The ids of runs of marks, encoded when first looked up."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__({b"": []})
        self._encode = encode

    def __missing__(self, marks: bytes) -> list[int]:
        self[marks] = ids = self._encode(marks)
        return ids


class WordTokenizer:
    """Encodes with a tokenizer that drops white space and lower-cases.

    No token of such a vocabulary crosses white space, so a text's ids are its words'
    ids in a row. Each distinct word is encoded once and remembered, and texts are put
    together from all known words' ids in one array, which is many times faster than
    encoding every text. Texts that may hold a special token's string go to the
    tokenizer whole. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        (self._between,) = self._encoded(BETWEEN)
        self._marks = _Marks(self._encoded)
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbered()
        self._ids, self._ends = np.empty(0, "<u4"), np.zeros(1, np.int32)

    def _encoded(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids

    def _learn(self, new: list[bytes]) -> None:
        # Letters a-z with marks after them need none of the tokenizer's cleaning and splitting, so they go
        # straight to its model. The result object for a text costs more than a word's ids, so others share one.
        tokenize, marks = self._tokenizer.model.tokenize, self._marks
        found: list[list[int]] = []
        others = []
        for w in new:
            stem = w.rstrip(MARKS)
            if stem.isalpha():
                found.append([t.id for t in tokenize(stem.decode())] + marks[w[len(stem) :]])
            else:
                others.append(len(found))
                found.append([])
        for k in range(0, len(others), 500):
            some = others[k : k + 500]
            if any(BETWEEN in new[i] for i in some):
                for i in some:
                    found[i] = self._encoded(new[i])
                continue
            ids = self._encoded(SPACED.join([new[i] for i in some]))
            start = 0
            for i in some:
                end = ids.index(self._between, start) if i != some[-1] else len(ids)
                found[i] = ids[start:end]
                start = end + 1
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), "<u4", int(lengths.sum()))])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths, dtype=np.int32)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self._numbers) > CACHED_WORDS:
            self._forget()
        texts = texts.cast(pa.string()).fill_null("")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = split.flatten().dictionary_encode()
        distinct, known = coded.dictionary.cast(pa.binary()).to_pylist(), len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int32, len(distinct))
        if len(self._numbers) > known:
            self._learn([w for w, n in zip(distinct, numbers.tolist(), strict=True) if n >= known])
        words = numbers[coded.indices.to_numpy()]
        starts = self._ends[words]
        lengths = self._ends[words + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()].astype(np.int64)).tolist()
        found = [ids[a:b] for a, b in pairwise(cuts)]
        for i in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)).tolist():
            found[i] = np.array(self._encoded(texts[i].as_py().encode()), "<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker and file, so words stay known across tasks."""
    return WordTokenizer(path)
