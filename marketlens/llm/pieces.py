"""SentencePiece BPE encoding and decoding of whole texts, many at a time on numpy arrays.

Covers models of type BPE with byte fallback, an added leading space and no text normalisation,
which give the same ids as the library's own ``encode`` and the same text as its ``decode``.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from marketlens.llm.merges import MergeTable, spread

SPACE = "▁"
_UNKNOWN = 2**16  # characters without a piece of their own stand as this plus their code point


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """Vocabulary and merge order of one model, read through the sentencepiece library."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        lib = SentencePieceProcessor(model_proto=model)
        size = range(lib.get_piece_size())
        if size.stop > _UNKNOWN:
            raise ValueError("vocabularies of more than 65,536 pieces are not covered")
        text = [lib.id_to_piece(i) for i in size]
        plain = [i for i in size if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.first_byte = lib.piece_to_id("<0x00>")
        scores = {text[i]: lib.get_score(i) for i in plain}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        characters = {c: _UNKNOWN + ord(c) for piece in scores for c in piece}
        ids = characters | {text[i]: i for i in plain}
        self.merges = MergeTable.of_pieces({piece: order[score] for piece, score in scores.items()}, ids)
        self.symbol = np.arange(0x110000, dtype=np.int64) + _UNKNOWN
        for i in plain:
            if len(text[i]) == 1:
                self.symbol[ord(text[i])] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        content = [bytes([i - self.first_byte]) if lib.is_byte(i) else
                   b"" if lib.is_control(i) else text[i].replace(SPACE, " ").encode() for i in size]
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_length = np.array([len(c) for c in content], np.int64)
        self.content_start = np.cumsum(self.content_length) - self.content_length

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each UTF-8 text ``data[offsets[i]:offsets[i + 1]]`` with begin and end ids, and where each starts."""
        lead = (data & 0xC0) != 0x80
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"),
                               np.uint32)
        at = np.concatenate([[0], np.cumsum(lead)])[offsets]
        full = np.flatnonzero(np.diff(at))
        # Every text that is not empty gets a space in front.
        symbols = self.symbol[np.insert(points, at[full], 0x20)]
        text_start = at[full] + np.arange(len(full))
        space = symbols == self.symbol[0x20]
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[text_start] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(symbols))
        ids, count = self.merges.merge_words(symbols, starts, ends)
        ids, first = self._bytes_for_unknown(ids, np.append(0, np.cumsum(count)))
        count = np.diff(first)
        per_text = np.zeros(len(offsets) - 1, np.int64)
        word_text = np.searchsorted(text_start, starts, side="right") - 1
        per_text[full] = np.bincount(word_text, weights=count, minlength=len(full)).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        out = np.insert(ids, np.repeat(bounds, 2)[1:-1], np.tile([self.begin, self.end], len(per_text)))
        return out.astype(np.uint32), bounds + 2 * np.arange(len(bounds))

    def _bytes_for_unknown(self, pieces: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(pieces >= _UNKNOWN)
        if not len(unknown):
            return pieces, first
        encoded = [chr(c).encode("utf-8", "surrogatepass") for c in (pieces[unknown] - _UNKNOWN).tolist()]
        width = np.ones(len(pieces), np.int64)
        width[unknown] = [len(c) for c in encoded]
        out = np.repeat(pieces, width)
        at = np.cumsum(width) - width
        out[spread(width[unknown], at[unknown])] = np.frombuffer(b"".join(encoded), np.uint8) + self.first_byte
        return out, np.append(at, len(out))[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids, without the leading space that encoding adds."""
        length = self.content_length[ids]
        data = self.content[spread(length, self.content_start[ids])]
        bounds = np.concatenate([[0], np.cumsum(length)])[offsets]
        flat = data.tobytes()
        texts = (flat[a:b].removeprefix(b" ") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))
        return [_valid(t) for t in texts]


def _valid(text: bytes) -> bytes:
    """Bytes that are not UTF-8, each as the replacement character."""
    try:
        text.decode()
        return text
    except UnicodeDecodeError:
        return text.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One parsed model per process."""
    return PieceModel(model)
