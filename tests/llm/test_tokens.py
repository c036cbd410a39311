"""Token ids against the tokenizer libraries; packing against its limits."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import packing
from marketlens.llm.byte_pairs import byte_pairs, vocabulary_path
from marketlens.llm.packing import best_fit, packed_documents
from marketlens.llm.pieces import model_path, piece_model
from marketlens.llm.shingles import text_blocks
from marketlens.llm.tokens import piece_tokens
from tests.llm.texts import ODD, clashing, documents, prose


def awkward_texts(count=3000):
    """Made-up texts of runs, blanks, quotes, signs and rare characters."""
    r = random.Random(11)
    signs = "aabbccdeehilnorsttv    ''\n\t.,!?-_=*#09é漢▁😀\xa0\x85\x1c"
    mixed = ["".join(r.choice(signs) for _ in range(r.randrange(50))) for _ in range(count)]
    runs = ["".join(r.choice("a -=*#\n'") * r.randrange(1, 9) for _ in range(r.randrange(20))) for _ in range(count // 3)]
    rare = ["".join(chr(r.randrange(1, 0xD7FF)) for _ in range(r.randrange(20))) for _ in range(count // 3)]
    return ["", " ", "<s> </s><|endoftext|>", "it's 'll''s", "the" * 5000, *mixed, *runs, *rare]


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    with open(model_path(), "rb") as file:
        content = file.read()
    library, texts, ids, decoded = SentencePieceProcessor(model_proto=content), awkward_texts(), [], []
    for _, _, data, offsets in text_blocks(pa.array(texts), 5000):
        tokens, starts = piece_model(content).encode(data, offsets)
        ids += [tokens[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        decoded += piece_model(content).decode(tokens, starts)
    want = library.encode(texts, add_bos=True, add_eos=True)
    assert ids == want
    assert decoded == [library.decode(w).encode() for w in want]


def test_byte_pairs_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path())
    library.encode_special_tokens = True
    with open(vocabulary_path(), "rb") as file:
        encoder = byte_pairs(file.read())
    texts, ids = awkward_texts(), []
    for _, _, data, offsets in text_blocks(pa.array(texts), 5000):
        tokens, starts = encoder.encode(data, offsets)
        ids += [tokens[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_documents_round_trip(spark):
    docs = documents(spark, ODD)
    rows = piece_tokens(clashing(docs)).collect()
    assert sorted(r["decoded"] for r in rows) == sorted(t or "" for _, t in ODD)
    assert {r["doc_id"]: len(r["ids"]) // 4 for r in rows if not r["decoded"]} == {1: 2, 2: 2}
    assert piece_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    r = np.random.default_rng(2)
    demands = np.stack([r.integers(1, 60, 500), np.ones(500), r.integers(1, 30, 500)], axis=1)
    capacities = np.array([100, 5, 70])
    bins = best_fit(demands, capacities, rule)
    used = np.stack([np.bincount(bins, weights=d) for d in demands.T], axis=1)
    assert (used <= capacities).all() and (used > 0).all()
    assert len(used) <= 1.15 * np.ceil((demands.sum(axis=0) / capacities).max())
    with pytest.raises(ValueError, match="larger than a bin"):
        best_fit(np.array([[101, 1, 1]]), capacities)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_plain_one(seed):
    sizes = np.random.default_rng(seed).integers(1, 129, 400)
    room, want = [], np.zeros(400, int)
    for item in np.argsort(-sizes, kind="stable"):
        fits = [(left, b) for b, left in enumerate(room) if left >= sizes[item]]
        if not fits:
            room.append(128)  # shares of it are exact
        want[item] = min(fits)[1] if fits else len(room) - 1
        room[want[item]] -= sizes[item]
    assert best_fit(sizes[:, None], [128]).tolist() == want.tolist()


@pytest.mark.parametrize("group", [20_000, 40])
def test_packed_sequences_hold_every_token_once(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    first = 2**60 + 1  # ids that a floating-point number could not hold
    texts = [(first + i, prose(i, 20 * (i % 40))) for i in range(120)]
    docs = documents(spark, texts + ODD)
    rows = packed_documents(clashing(docs), length=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    with open(vocabulary_path(), "rb") as file:
        encoder = byte_pairs(file.read())
    for i, text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        ids = np.append(encoder.encode(data, np.array([0, len(data)]))[0], 0).astype("<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert [r["length"] for r in own[1:]] == [256] * (len(own) - 1)
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own]
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= total / 256 + 3 * (1 + 128 // group)
    assert packed_documents(docs.limit(0)).count() == 0
