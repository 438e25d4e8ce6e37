"""Fast encoding of whole texts with a `tokenizers` byte-level BPE file.

A byte-level BPE tokenizer cuts a text into words before merging and merges each word on its own.
Cutting at places where it always cuts, and encoding each distinct piece once, therefore gives the
same ids as encoding the whole text, at a fraction of the cost. Tokenizers of another kind encode
whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from . import spans

# Latin-1 letters are the UTF-8 bytes C3 80..BF, without the signs for times (97) and divided (B7).
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_GRAPH = np.zeros(256, bool)
_GRAPH[0x21:0x7F] = True
_PUNCTUATION = _GRAPH & ~_ASCII_LETTER
_PUNCTUATION[ord("0") : ord("9") + 1] = False
_PUNCTUATION[ord("'")] = False



def _byte_alphabet() -> np.ndarray:
    """Byte-level BPE's printable stand-in for each byte: itself, or the next code from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    codes = np.arange(256, dtype="<u4")
    others = [b for b in range(256) if b not in printable]
    codes[others] = 256 + np.arange(len(others))
    return codes


BYTE_ALPHABET = _byte_alphabet()
REMEMBERED_WORDS = 200_000


class TextEncoder:
    """Encodes texts; remembers the ids of the pieces it met lately, up to twice a fixed number."""

    def __init__(self, tokenizer_json: str, plain_text: bool = False):
        """With `plain_text`, the strings of special tokens are text like any other."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain_text
        settings = json.loads(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        self.by_piece = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not settings.get("normalizer")
            and settings["model"].get("type") == "BPE"
        )
        self.added = [t["content"].encode() for t in settings.get("added_tokens", []) if not (plain_text and t["special"])]
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def __call__(self, texts: pa.Array):
        """Yields, for runs of rows: the first row, the ids of all its texts, and their counts."""
        for chunk in spans.chunks(texts):
            if self.by_piece:
                ids, counts = self._pieces(chunk)
            else:
                each = [self._whole(chunk.data[a:b].tobytes()) for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]
                counts = np.array([len(x) for x in each], np.int64)
                ids = np.concatenate(each) if each else np.zeros(0, np.uint32)
            yield chunk.first_row, ids, counts

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def _pieces(self, chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
        data = chunk.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(chunk.rows, np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[self._outside_added_tokens(data.tobytes(), _safe_cuts(data))] = True
        begins[chunk.bounds] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        keys = spans.SpanHasher(data)(starts, ends)
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        pieces = self._look_up(distinct.tolist(), data, starts[sample], ends[sample])
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        table = np.frombuffer(b"".join(pieces), np.uint32)
        offsets = np.cumsum(lengths) - lengths
        own = lengths[which]
        stops = np.cumsum(own)
        ids = table[np.repeat(offsets[which] - (stops - own), own) + np.arange(stops[-1])]
        ends_at = np.concatenate([[0], stops])[np.searchsorted(starts, chunk.bounds, "left")]
        return ids, np.diff(ends_at)

    def _outside_added_tokens(self, raw: bytes, cuts: np.ndarray) -> np.ndarray:
        """The tokenizer finds its added tokens before it cuts words, so none of them is cut."""
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                cuts = cuts[(cuts <= at) | (cuts >= at + len(token))]
                at = raw.find(token, at + len(token))
        return cuts

    def _look_up(self, keys: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, keys))
        lacking = [i for i, ids in enumerate(found) if ids is None]
        for i in lacking:
            found[i] = self.older.get(keys[i])
        new = [i for i in lacking if found[i] is None]
        if new:
            for i, ids in zip(new, self._encode_pieces(data, starts[new], ends[new])):
                found[i] = ids
        self.known.update((keys[i], found[i]) for i in lacking)
        return found

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The ids of each piece, as packed 32-bit numbers."""
        others = np.concatenate([[0], np.cumsum(~_letters(data))])
        one_word = others[ends] - others[starts] == (data[starts] == 0x20)
        one_word &= ends - starts > (data[starts] == 0x20)
        raw, forms = data.tobytes(), BYTE_ALPHABET[data].tobytes().decode("utf-32-le")
        merged = self.tokenizer.model.tokenize
        ids, counts = array("I"), []
        for start, end, word in zip(starts.tolist(), ends.tolist(), one_word.tolist()):
            # The merges alone decide about one word.
            own = [t.id for t in merged(forms[start:end])] if word else self._whole(raw[start:end]).tolist()
            ids.extend(own)
            counts.append(4 * len(own))
        packed = ids.tobytes()
        for stop, size in zip(accumulate(counts), counts):
            yield packed[stop - size : stop]


def _letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of Latin letters up to U+024F."""
    letters = _ASCII_LETTER[data]
    lead, after = data[:-1], data[1:]
    pairs = (lead >= 0xC4) & (lead <= 0xC9) | (lead == 0xC3) & (after != 0x97) & (after != 0xB7)
    letters[:-1] |= pairs
    letters[1:] |= pairs
    return letters


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where byte-level BPE always starts a new word."""
    before, here = data[:-1], data[1:]
    latin = np.zeros(len(before), bool)
    if len(data) > 2:
        low = before[1:]
        latin[1:] = (data[:-2] == 0xC3) & (low >= 0x80) & (low <= 0xBF) & (low != 0x97) & (low != 0xB7)
    letter, visible = _ASCII_LETTER[before] | latin, _GRAPH[before] | latin
    cut = letter & _PUNCTUATION[here]
    cut |= _PUNCTUATION[before] & _ASCII_LETTER[here]
    # White space after a visible character starts a word, or belongs to the one after it.
    cut |= visible & ((here == 0x20) | (here == 0x0A))
    # So does what follows a single line break.
    cut[1:] |= visible[:-1] & (before[1:] == 0x0A) & _GRAPH[here[1:]]
    return np.flatnonzero(cut) + 1
