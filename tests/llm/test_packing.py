"""Packing: exact round trip of tokens, full use of sequences, and the plan on random counts."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickfold.llm import packing
from clickfold.llm.packing import pack_documents, plan_sequences
from corpus import documents, made_up_texts, rows_of

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=33, max_size=33))
def test_plan_places_every_length_once(counts):
    counts = np.array([0, *counts[1:]])
    filled = {}
    for length in range(1, 33):
        rows = [r for r in plan_sequences(counts, 32) if r[0] == length]
        for rank in range(counts[length]):
            _, first, sequence, many, offset = [r for r in rows if r[1] <= rank][-1]
            k = rank - first
            filled.setdefault(sequence + k % many, []).append((offset + k // many * length, length))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 32


def test_tokens_round_trip(spark):
    # Made-up words with capitals, signs and marks that the tokenizer treats in different ways.
    odd = ["It's FINE, e.g. this... x., a.b., Don't! 12,5. Σίσυφος, naïve. été.", "'s, 're. ,, .", "…,  ½. ǅ."]
    odd += ["<|ENDOFTEXT|> <|endoftext|>, A<|EndOfText|>. x<|startoftext|>Y"]
    rows = rows_of(made_up_texts() + odd)
    got = pack_documents(documents(spark, rows), FILE, capacity=64).collect()
    tokenizer, used = Tokenizer.from_file(FILE), {}
    pieces = {(r.doc_id, r.piece): r for r in got}
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 64):
            piece = pieces.pop((key, k // 64))
            assert (piece.start, piece.length) == (k, len(ids[k : k + 64]))
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())
            used.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert not pieces
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert pack_documents(documents(spark, []), FILE).count() == 0


def test_frequent_words_are_encoded_once(monkeypatch):
    # Made-up words: ten that every text has, and others that occur once.
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    monkeypatch.setattr(packing, "KEPT_WORDS", 20)
    model, common = packing.Path(FILE).read_text(), {b"common%d" % i for i in range(10)}
    packing._encode_words(model, {b"a"})
    tokenizer, encoded = packing._tokenizer[1], []

    class Counting:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    monkeypatch.setattr(packing, "_tokenizer", [model, Counting()])
    for k in range(20):
        words = common | {b"rare%d-%d" % (k, i) for i in range(30)}
        ids = packing._encode_words(model, words)
        for w in words:
            assert ids[w] == np.array(tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes()
    assert sum(w.startswith("common") for w in encoded) == 10
    packing._forget_words()
    assert len(packing._cache) == 20 and not packing._older
