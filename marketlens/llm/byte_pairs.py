"""Byte-level BPE token ids of whole texts, many at a time on numpy arrays.

Reads a vocabulary file of the tokenizers library (type BPE, byte-level splitting, no normaliser)
and gives the ids that library gives; strings of special tokens in a text are ordinary text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np

from marketlens.llm.merges import MergeTable

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

#: Characters with the Unicode property White_Space.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """How the file writes bytes: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Vocabulary and merge order of one file."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)["model"]
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        rows = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]
        self.merges = MergeTable(*np.array(rows, np.int64).T)
        self.symbol = np.zeros(256, np.int64)
        for character, byte in _byte_characters().items():
            self.symbol[byte] = ids[character]
        kind = {"L": _LETTER, "N": _NUMBER}
        self.kind = np.array([kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.int8)
        self.kind[_SPACES] = _SPACE

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each UTF-8 text ``data[offsets[i]:offsets[i + 1]]``, and where each starts (and the end)."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"),
                               np.uint32)
        start = self._word_starts(points, np.searchsorted(byte_at, offsets))
        starts = byte_at[start]
        ids, count = self.merges.merge_words(self.symbol[data], starts, np.append(starts[1:], len(data)))
        bounds = np.append(0, np.cumsum(count))
        return ids, bounds[np.searchsorted(starts, offsets)]

    def _word_starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words begin: runs of letters, numbers or other signs, each with one blank before it.

        Further white space stands alone, and so do the English endings 's 't 'm 'd 're 've 'll.
        """
        kind = self.kind[points]
        new_text = np.zeros(len(points) + 1, bool)
        new_text[texts] = True
        run = new_text[:-1].copy()
        run[1:] |= kind[1:] != kind[:-1]
        start = run.copy()
        # The last white space before a run begins a word; if it is a blank, the run belongs to that word.
        after_space = np.flatnonzero(run & (kind != _SPACE) & ~new_text[:-1])
        after_space = after_space[kind[after_space - 1] == _SPACE]
        start[after_space - 1] = True
        with_blank = after_space[points[after_space - 1] == 0x20]
        start[with_blank] = False
        mark = np.flatnonzero(start & (points == ord("'")))
        ahead = np.append(points, [0, 0, 0])
        one, two = ahead[mark + 1], ahead[mark + 2]
        same, same_two = ~new_text[mark + 1], ~new_text[np.minimum(mark + 2, len(points))]
        short = same & np.isin(one, [ord(c) for c in "stmd"])
        long = same & same_two & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                                  | (one == ord("l")) & (two == ord("l")))
        start[mark[short | long] + 1] = False
        ends = np.concatenate([mark[short] + 2, mark[long] + 3])
        start[ends[ends < len(points)]] = True
        return np.flatnonzero(start)


@lru_cache(maxsize=2)
def byte_pairs(vocabulary: bytes) -> BytePairs:
    """One parsed vocabulary per process."""
    return BytePairs(vocabulary)
