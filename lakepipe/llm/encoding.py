"""Token ids of many texts, by the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from .text_batches import split_words, totals

#: Beyond this many words, the next texts start with none remembered.
REMEMBERED_WORDS = 600_000
#: New words that are encoded at once, and what stands between them.
JOINED_WORDS = 256
SEPARATOR = "~"
_PROBES = ("a", "Zz", "9", "é", "ß", "...", "'s", "###", "漢", "<|", "the", SEPARATOR)


def vocabulary_path(path: str) -> str:
    """A file's own path, or for a bare name the file in the folder that TOKENIZER_DIR names."""
    return path if os.path.isabs(path) else os.path.join(os.environ["TOKENIZER_DIR"], path)


class Encoder:
    """Ids exactly as the tokenizer's library gives them, without added special tokens.

    ``.json`` files are read with tokenizers, ``.model`` files with
    sentencepiece.  Where a tokenizer drops the white space between words,
    a text's ids are those of its words in turn, so each word is encoded
    once and remembered.  Whether that holds is found by trying it.
    """

    def __init__(self, path: str):
        path = vocabulary_path(path)
        self._forget()
        if path.endswith(".model"):
            import sentencepiece

            self._pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._library = None
            self.by_word = False
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
            self.by_word = self._drops_white_space()

    def _drops_white_space(self) -> bool:
        apart = {p: self.encode(p) for p in _PROBES}
        self._separator = apart[SEPARATOR][0]
        return len(apart[SEPARATOR]) == 1 and all(self.encode(f"{a}{gap}{b}") == apart[a] + apart[b] for a in _PROBES for b in _PROBES for gap in (" ", "\n", " \t"))

    def encode(self, text: str) -> list[int]:
        if self._library is None:
            return self._pieces.encode(text, num_threads=1)
        return self._library.encode(text, add_special_tokens=False).ids

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Ids, and the characters of ``text`` that each stands for."""
        if self._library is None:
            pieces = self._pieces.encode(text, return_type="proto").pieces
            raw = np.frombuffer(text.encode(), np.uint8)
            # The library counts bytes: characters before a byte are the bytes there that begin one.
            before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80))).tolist()
            return [p.id for p in pieces], [(before[p.begin], before[p.end]) for p in pieces]
        coded = self._library.encode(text, add_special_tokens=False)
        return coded.ids, coded.offsets

    def _numbered(self, words: list[str]) -> np.ndarray:
        """Where each of ``words`` stands among the remembered ones; new ones are encoded."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        found = np.fromiter(map(self._numbers.get, words, repeat(-1)), np.int64, len(words))
        unseen = np.flatnonzero(found < 0)
        ids, sizes = [self._ids], [self._sizes]
        for first in range(0, len(unseen), 10_000):
            part = [words[k] for k in unseen[first : first + 10_000]]
            for new_ids, new_sizes in self._encoded(part):
                ids.append(new_ids)
                sizes.append(new_sizes)
            self._numbers.update(zip(part, range(len(self._numbers), len(self._numbers) + len(part))))
        found[unseen] = np.arange(len(self._sizes), len(self._sizes) + len(unseen))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)
        return found

    def _encoded(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and sizes of ``words``, of which many are encoded at once with a separator after each."""
        groups = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        joined = [f" {SEPARATOR} ".join([*group, ""]) for group in groups]
        for group, coded in zip(groups, self._library.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(coded.ids, np.uint32)
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(group):
                yield np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
            else:
                # Some word holds the separator itself.
                apart = [self.encode(word) for word in group]
                yield np.array(list(chain.from_iterable(apart)), np.uint32), np.array(list(map(len, apart)), np.int64)

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        if not self.by_word:
            return np.diff(self.ids(texts)[1])
        words = split_words(texts)
        numbers = self._numbered(words.vocabulary.to_pylist())
        return totals(self._sizes[numbers][words.codes], words.starts)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where those of each text start (one more entry than texts)."""
        if not self.by_word:
            plain = [t or "" for t in texts.to_pylist()]
            if self._library is None:
                coded = self._pieces.encode(plain, num_threads=1) if plain else []
            else:
                coded = [c.ids for c in self._library.encode_batch_fast(plain, add_special_tokens=False)]
            starts = np.concatenate(([0], np.cumsum([len(c) for c in coded], dtype=np.int64)))
            return np.fromiter((i for c in coded for i in c), np.uint32, int(starts[-1])), starts
        words = split_words(texts)
        numbers = self._numbered(words.vocabulary.to_pylist())
        lengths = self._sizes[numbers][words.codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        first = (np.cumsum(self._sizes) - self._sizes)[numbers][words.codes]
        taken = np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])
        return self._ids[taken], ends[words.starts]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder for ``path``, loaded once in each worker process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
