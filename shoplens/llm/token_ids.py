"""Token ids of whole texts by a ready-made tokenizer file.

Most words of a corpus recur, so every worker keeps the ids of words that it has met and
asks the tokenizer only for new ones. The ids are those of the whole text: the tokenizers
used here never join a word with white space or a sign that follows it.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

WORDS_KEPT = 500_000
# Longer words, in bytes, are not remembered: texts without white space may be one word.
LONGEST_KEPT = 64
_SPACE = np.isin(np.arange(256), [ord(" "), ord("\n")])
_SIGN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
# Second bytes of the letters from À to ÿ, which all start with the same byte.
_ACCENTED = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])
_ACCENT = 0xC3
_LETTERS = "".join(chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")
# White space and separators that tokenizers may class differently, and signs that become ASCII
# letters in lower case: texts with them are encoded whole.
_UNCOMMON = re.compile("[^\\S \n]|[\u180e\u0130\u212a]")
_USUAL_BYTES = bytes(set(range(256)) - {chr(c).encode()[0] for c in range(0xD800) if _UNCOMMON.match(chr(c))})


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all ``texts`` (UTF-8) in a row, and the number of the first piece of each text and of the end.

    A text is divided before white space, and behind letters that an ASCII sign follows.
    """
    data = b"".join(texts)
    raw = np.frombuffer(data, np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    cut = np.zeros(len(raw) + 1, bool)
    space, letter = _SPACE[raw], _LETTER[raw]
    letter[1:] |= _ACCENTED[raw[1:]] & (raw[:-1] == _ACCENT)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (_SIGN[raw[1:]] & letter[:-1])
    cut[ends] = True
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, ends)


class WordMemory:
    """Encode texts to unsigned 32-bit ids in the machine's (little-endian) order, remembering the ids of words."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Texts that name special tokens are encoded whole, as these may reach over several pieces.
        self.names = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words_kept, self.known, self.earlier = words_kept, {}, {}
        # What the model is given for each letter, if it is given words of these letters in one part.
        seen = {ord(c): "".join(self._model_parts(c)) for c in " " + _LETTERS}
        self.letters = seen if self._model_parts(" " + _LETTERS) == [(" " + _LETTERS).translate(seen)] else None

    def _model_parts(self, text: str) -> list[str]:
        """The parts of ``text`` that the tokenizer would pass to its model."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word. Those of plain letters go straight to the tokenizer's model, which takes a quarter of the time."""
        found, others = {}, []
        for word in words:
            text = word.decode()
            if self.letters and _PLAIN.fullmatch(text):
                found[word] = array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
            else:
                others.append(word)
        found.update(zip(others, self._encode([w.decode() for w in others]), strict=True))
        return found

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words. Of those kept, the ones that were not met for longest are forgotten."""
        if len(self.known) > self.words_kept // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        new = [w for w in words if w not in known]
        found = self._encode_words([w for w in new if w not in earlier])
        found.update((w, earlier[w]) for w in new if w in earlier)
        known.update((w, ids) for w, ids in found.items() if len(w) <= LONGEST_KEPT)
        return [found[w] if w in found else known[w] for w in words]

    def encode(self, texts) -> list[bytes]:
        """The ids of every text; none for null and empty texts."""
        texts = [t or "" for t in texts]
        parts = [t.encode() for t in texts]
        low = b"\n".join(parts).lower()
        named = [n for n in self.names if n in low]
        whole = [i for i, p in enumerate(parts) if (p.translate(None, _USUAL_BYTES) and _UNCOMMON.search(texts[i]))
                 or (named and any(n in p.lower() for n in named))]
        for i in whole:
            parts[i] = b""
        pieces, first = split_words(parts)
        coded = pieces.dictionary_encode()
        ids = self._recall(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = coded.indices.to_numpy()
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts)
        row = np.frombuffer(b"".join(ids), np.uint32)[place].tobytes()
        edges = (4 * ends[first]).tolist()
        out = [row[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        for i, found in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
            out[i] = found
        return out


@functools.lru_cache(maxsize=2)
def word_memory(path: str) -> WordMemory:
    """The memory that all tasks of a worker process share for a tokenizer file."""
    return WordMemory(path)
