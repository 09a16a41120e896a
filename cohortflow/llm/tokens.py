"""Token ids of whole texts, word by word with a memory of words seen before."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Different words, and different parts of words, remembered by one worker process before it starts afresh.
MAX_WORDS = 600_000
#: Parts encoded in one call.
CALL_PARTS = 200
#: Separators of ``str.split`` that the tokenizer does not treat as white space.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Finds characters whose lower case or composition may depend on their neighbours.
_NEEDS_CONTEXT = regex.compile("[^\\x00-\u024f]").search
#: Ends each word where many are split into parts at once.
_END = "\n"


def _strings(values: pa.Array) -> list[str]:
    """The same as ``to_pylist`` for texts without nulls, in a fifth of the time."""
    return values.to_numpy(zero_copy_only=False).tolist()


class _Ragged:
    """Lists of ids stored end to end, found by key."""

    def __init__(self) -> None:
        self.at: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def add(self, keys: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.at.update(zip(keys, range(len(self.at), len(self.at) + len(keys))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def find(self, keys: list[str]) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        return np.fromiter(map(self.at.get, keys, repeat(-1)), np.int64, len(keys))

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the keys with these numbers end to end, and the offsets between them."""
        start, length = self.ends[which], self.ends[which + 1] - self.ends[which]
        offsets = np.append(0, np.cumsum(length))
        return self.ids[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)], offsets


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and marks the ends of words in its vocabulary.

    The ids equal those of encoding the text as a whole without adding special tokens. Words, and the parts
    that the tokenizer splits them into, are encoded once and then looked up, which is several times faster.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        described = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = described["model"]["end_of_word_suffix"]
        vocabulary = described["model"]["vocab"]
        self._closes = np.zeros(self._tokenizer.get_vocab_size(), bool)
        #: The smallest type that holds every id.
        self.id_type = np.dtype("<u2" if len(self._closes) <= 1 << 16 else "<u4")
        self._closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._split = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|" + _END).findall
        # A text with one of these is encoded as a whole.
        self._apart = (*_NOT_SPACE, *{token["content"][:2] for token in described["added_tokens"]})
        self._forget()

    def _forget(self) -> None:
        self._words, self._parts = _Ragged(), _Ragged()
        self._parts.add([_END], np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _learn_parts(self, parts: list[str]) -> None:
        calls = [" ".join(parts[i:i + CALL_PARTS]) for i in range(0, len(parts), CALL_PARTS)]
        encoded = self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        self._parts.add(parts, ids, np.diff(np.flatnonzero(self._closes[ids]), prepend=-1))

    def _learn_plain(self, words: list[str]) -> None:
        parts = pa.array(self._split((_END.join(words) + _END).lower()), pa.large_string()).dictionary_encode()
        keys, order = _strings(parts.dictionary), parts.indices.to_numpy()
        found = self._parts.find(keys)
        if len(unknown := np.flatnonzero(found < 0)):
            new = [keys[i] for i in unknown]
            self._learn_parts(new)
            found[unknown] = self._parts.find(new)
        ids, offsets = self._parts.take(found[order])
        self._words.add(words, ids, np.diff(offsets[np.flatnonzero(order == keys.index(_END))], prepend=0))

    def _learn_whole(self, texts: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._words.add(texts, np.fromiter((i for ids in encoded for i in ids), np.uint32), np.array([len(ids) for ids in encoded]))

    def _split_texts(self, texts: pa.Array) -> tuple[pa.Array, set[str]]:
        """The words of each text, and the texts that stay whole because their parts depend on each other."""
        words = pc.utf8_split_whitespace(texts)
        apart = pc.match_substring(texts, self._apart[0])
        for mark in self._apart[1:]:
            apart = pc.or_(apart, pc.match_substring(texts, mark))
        if not pc.any(apart).as_py():
            return words, set()
        alone = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        return pc.if_else(apart, alone, words), set(texts.filter(apart).to_pylist())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the offsets of each text's ids. A null text has none."""
        if max(len(self._words.at), len(self._parts.at)) > MAX_WORDS:
            self._forget()
        split, whole = self._split_texts(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        keys = _strings(words.dictionary)
        found = self._words.find(keys)
        if len(unknown := np.flatnonzero(found < 0)):
            new = [keys[i] for i in unknown]
            in_context = {word for word in new if word in whole or _NEEDS_CONTEXT(word)}
            if in_context:
                self._learn_whole(sorted(in_context))
            if len(in_context) < len(new):
                self._learn_plain([word for word in new if word not in in_context])
            found[unknown] = self._words.find(new)
        ids, offsets = self._words.take(found[words.indices.to_numpy()])
        return ids, offsets[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process for ``definition``, the content of its JSON file."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
