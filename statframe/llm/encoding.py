"""Fast exact token ids for whole texts.

A tokenizer whose file says that it normalises and splits at white space gives
each white-space-separated word the same ids wherever the word stands.  So the
tokenizer library encodes each distinct word once per worker, and texts are
put together from those ids.  Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from statframe.llm.words import SIGN, find_words

MAX_CACHED_WORDS = 3_000_000

# Lines other than letters with signs behind them. (A capital I with a dot turns into two characters.)
_NOT_PLAIN = regex.compile(r"(?mV1)^(?![\p{L}--\u0130]*[!-/:-@\[-`\{-\~]*$).+$")


class TextEncoder:
    """Encodes text columns with one tokenizer file; special tokens are not added."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.by_word = self._splits_at_blanks(setup)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            # For words already known to be one piece, the costly split pattern is not needed.
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation("contiguous"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    @staticmethod
    def _splits_at_blanks(setup: dict) -> bool:
        """Whether words end in ``</w>`` and the split is the one into letters, single digits and signs."""
        steps = (setup.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = (steps[0].get("pattern") or {}).get("Regex", "")
        return setup["model"].get("end_of_word_suffix") == "</w>" and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+") and bool(steps[0].get("invert"))

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.place = np.zeros(0, np.int64)  # where each one's ids begin in ``ids``
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, one after the other; the number of ids of each word; the order they come in."""
        lines = b"\n".join(words).decode("utf-8", "replace")
        sizes = np.array([len(x) + 1 for x in lines.split("\n")])
        other = np.zeros(len(words), bool)
        other[np.searchsorted(np.cumsum(sizes), [m.start() for m in _NOT_PLAIN.finditer(lines)], "right")] = True

        plain, rest = np.flatnonzero(~other), np.flatnonzero(other)
        texts = [words[i].decode("utf-8", "replace") for i in rest.tolist()]
        lists = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array(list(chain.from_iterable(lists)), self.dtype)
        counts = np.array([len(x) for x in lists], np.int64)
        if len(plain):
            stream = np.array(self.plain.encode_batch_fast([_NOT_PLAIN.sub("", lines)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(self.ends_word[stream]) + 1
            first = np.array([words[i][0] for i in plain.tolist()])
            last = np.array([words[i][-1] for i in plain.tolist()])
            pieces = np.cumsum(1 + (~SIGN[first] & SIGN[last]))
            if len(ends) != pieces[-1]:
                raise ValueError("the tokenizer splits a plain word in an unexpected way")
            ids = np.concatenate([stream, ids])
            counts = np.concatenate([np.diff(ends[pieces - 1], prepend=0), counts])
        return ids, counts, np.concatenate([plain, rest])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offsets of the texts in them.

        A null or empty text has the end id only.
        """
        if not self.by_word:
            lists = [x.ids for x in self.tokenizer.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)]
            offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lists], dtype=np.int64)])
            return np.array([i for x in lists for i in (*x, end_id)], self.dtype), offsets

        # Case and signs behind a word don't change its ids, but for letters with combining accents
        # (which start with the byte CC) and for special tokens.
        same = not any(pc.any(pc.match_substring(texts.cast(pa.large_binary()), x)).as_py() for x in (b"\xcc", b"<|"))
        words = find_words(texts, lower=same, tails=not same)
        distinct, example, code = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MAX_CACHED_WORDS:
            self._forget()
        slot = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[slot] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            raw, at = words.data.tobytes(), example[new]
            ids, counts, order = self._encode_words([raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            known = np.concatenate([self.known, distinct[new][order]])
            order = np.argsort(known, kind="stable")
            self.place = np.concatenate([self.place, len(self.ids) + np.cumsum(counts) - counts])[order]
            self.count = np.concatenate([self.count, counts])[order]
            self.ids, self.known = np.concatenate([self.ids, ids]), known[order]
            slot = np.searchsorted(self.known, distinct)

        lengths = self.count[slot][code] if len(distinct) else np.zeros(0, np.int64)
        places = self.place[slot][code] if len(distinct) else np.zeros(0, np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        offsets = before[words.first] + np.arange(len(texts) + 1)
        tokens = self.ids[np.repeat(places - before[:-1], lengths) + np.arange(before[-1])]
        out = np.full(offsets[-1], end_id, self.dtype)
        inner = np.ones(offsets[-1], bool)
        inner[offsets[1:] - 1] = False
        out[inner] = tokens
        return out, offsets
