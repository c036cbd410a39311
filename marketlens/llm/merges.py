"""Byte-pair merging of many words at once on flat numpy arrays.

All distinct words of a block lie behind each other in one array of symbols.  Each round finds the
lowest pair rank of every word, merges that pair at its leftmost non-overlapping places in all words
together, and compacts the array; words without a pair left are done and leave it.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.shingles import span_hashes

_NONE = np.int64(2**62)
_ID_BITS = np.int64(21)

#: Distinct words remembered between blocks, about 40 MB; beyond that the memory starts afresh.
KNOWN_WORDS = 800_000


class MergeTable:
    """Which pairs of symbols merge, into what, and in which order (lower ranks first).

    Symbol ids must be below 2**21.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self._fill(left << _ID_BITS | right, rank << _ID_BITS | merged)
        # A merge may be done at several places of a word at once only if the new symbol cannot
        # take part in a pair of equal or better rank, which would have come first.
        made_at = np.full(2**21, -1, np.int64)
        made_at[merged] = rank
        self.one_at_a_time = np.zeros(int(rank.max(initial=0)) + 1, bool)
        for side in (left, right):
            self.one_at_a_time[made_at[side[rank <= made_at[side]]]] = True
        self._forget()

    @classmethod
    def of_pieces(cls, ranks: dict[str, int], ids: dict[str, int]) -> MergeTable:
        """Any two symbols that together spell a piece merge into it, at the piece's rank."""
        rows = [(ids[piece[:cut]], ids[piece[cut:]], rank, ids[piece]) for piece, rank in ranks.items()
                for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids]
        return cls(*np.array(rows, np.int64).reshape(-1, 4).T)

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open-addressing hash table: free slots hold -1, a key lies at most ``probes`` slots on."""
        self.bits = max(int(len(keys) * 4).bit_length(), 4)
        self.keys = np.full(2**self.bits, -1, np.int64)
        self.values = np.full(2**self.bits, _NONE, np.int64)
        slot, left, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(left):
            free = left[self.keys[slot[left]] < 0]
            self.keys[slot[free]] = keys[free]
            placed = left[self.keys[slot[left]] == keys[left]]
            self.values[slot[placed]] = values[placed]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) % len(self.keys)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair in one number, or a very large one if it does not merge."""
        keys = left << _ID_BITS | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_start = np.empty(0, np.int64)
        self.known_count = np.empty(0, np.int64)
        self.known_pieces = np.empty(0, np.int32)

    def merge_words(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word ``symbols[start:end]``: all symbols left, and how many each word has.

        Equal words are merged once; up to ``KNOWN_WORDS`` of them are remembered for later calls.
        """
        codes = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
        words, sample, which = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, words)
        fresh = np.ones(len(words), bool)
        inside = np.flatnonzero(at < len(self.known))
        fresh[inside] = self.known[at[inside]] != words[inside]
        sample = sample[fresh]
        length = ends[sample] - starts[sample]
        pieces, first = self.merge(symbols[spread(length, starts[sample])], np.cumsum(length) - length)
        if len(self.known) + len(first) > KNOWN_WORDS and len(self.known):
            self._forget()
            return self.merge_words(symbols, starts, ends)
        at = at[fresh]
        self.known = np.insert(self.known, at, words[fresh])
        self.known_start = np.insert(self.known_start, at, first[:-1] + len(self.known_pieces))
        self.known_count = np.insert(self.known_count, at, np.diff(first))
        self.known_pieces = np.concatenate([self.known_pieces, pieces.astype(np.int32)])
        row = np.searchsorted(self.known, words)[which]
        count = self.known_count[row]
        return self.known_pieces[spread(count, self.known_start[row])], count

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word fully: the symbols left, word by word, and where each word starts (and the end).

        ``starts`` holds the first symbol of each word; every word has at least one symbol.
        """
        n_words = len(starts)
        if not n_words:
            return symbols, np.zeros(1, np.int64)
        symbols = symbols.astype(np.int64)
        word = np.repeat(np.arange(n_words, dtype=np.int32), np.diff(np.append(starts, len(symbols))))
        pair = np.full(len(symbols), _NONE, np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self.pairs(symbols[inner], symbols[inner + 1])
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(pair, first)
            finished = np.repeat(lowest == _NONE, length)
            if finished.any():
                done_symbols.append(symbols[finished])
                done_words.append(word[finished])
                going = ~finished
                symbols, word, pair = symbols[going], word[going], pair[going]
                length, lowest = length[lowest != _NONE], lowest[lowest != _NONE]
                if not len(symbols):
                    break
            rank = lowest >> _ID_BITS
            at = np.flatnonzero((pair >> _ID_BITS) == np.repeat(rank, length))
            # Of pairs that overlap, every second one merges, from the left.
            fresh = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(word[at]) != 0)])
            order = np.arange(len(at))
            at_run = order - np.maximum.accumulate(np.where(fresh, order, 0))
            first_of_word = np.concatenate([[True], np.diff(word[at]) != 0])
            single = self.one_at_a_time[pair[at] >> _ID_BITS]
            at = at[np.where(single, first_of_word, at_run % 2 == 0)]
            symbols[at] = pair[at] & np.int64(2**21 - 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            pair[changed] = _NONE
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self.pairs(symbols[changed], symbols[changed + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(n_words + 1))


def spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i], starts[i] + 1, ...`` of ``lengths[i]`` items each, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
