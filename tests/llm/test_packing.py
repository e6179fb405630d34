"""Packing: token ids against the plain tokenizer, the plan, and every piece in its place."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoplens.llm.packing import combinations, non_negative_least_squares, pack_documents, plan_sequences
from shoplens.llm.tokens import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up: special strings, case, accents, control characters and blanks.
ODD = ["a<|endoftext|> b<|startoftext|>c", "<|ENDOFTEXT|> <|endoftext|>", None, "", " \n ", "don't 's x́ ́x é ü",
       "q\x85r \x1c 12 3'4", "İstanbul ΑΣ Σ ας. ß", "The THE the, the"]


def plain_ids(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_whole_texts():
    tokenizer = WordTokenizer(TOKENIZER)
    for _ in range(2):  # with words unknown, then known
        found = []
        for ids, offsets in tokenizer.encode(pa.array(ODD)):
            found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert found == [plain_ids(text) for text in ODD]


def test_least_squares_on_known_solutions():
    pick = np.random.default_rng(2)
    a, x = pick.random((12, 6)), np.array([0, 3, 0, 1, 0, 7.0])
    assert np.allclose(non_negative_least_squares(a, a @ x), x, atol=1e-6)
    assert np.allclose(non_negative_least_squares(np.eye(3), np.array([1, -2, 3.0])), [1, 0, 3])


def test_plan_uses_every_piece_once():
    pick = random.Random(4)
    for histogram in ({}, {1: 1}, {16: 5, 9: 1000}, {k: pick.randrange(200) for k in range(1, 17)}):
        uses = plan_sequences(histogram, 16)
        used = {k: sum(way.get(k, 0) * times for way, times in uses) for k in histogram}
        assert used == histogram
        assert all(sum(k * n for k, n in way.items()) <= 16 for way, _ in uses)
    assert all(sum(k * n for k, n in way.items()) == 16 for way in combinations(16))


def test_every_id_is_packed_once(spark):
    pick = random.Random(5)
    texts = ODD + [" ".join(pick.choice(["alpha", "beta", "gamma,", "Delta."]) for _ in range(pick.randrange(300)))
                   for _ in range(300)]
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    pieces = pack_documents(docs, TOKENIZER, length=64, grain=4).collect()

    expected = {}
    for doc_id, text, _ in rows:
        expected.setdefault(doc_id, []).append(plain_ids(text) + [1])
    found = {}
    for p in pieces:
        found.setdefault(p.doc_id, []).append((p.doc_tokens, p.start, p.length, p.ids_crc32))
    for doc_id, own in expected.items():
        cut = [(len(ids), at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4")))
               for ids in own for at in range(0, len(ids), 64)]
        assert sorted(found[doc_id]) == sorted(cut)

    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(ids) for own in expected.values() for ids in own)
    assert len(sequences) * 64 < 1.1 * total


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).collect() == []
