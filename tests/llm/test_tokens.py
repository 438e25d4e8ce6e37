"""Packed token ids: exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import encoding, packing, tokens
from llm.rows import DOCS, ODD, frame, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 70_001, dtype=np.uint64).astype(np.uint32)
    packed = packing.pack(ids, width)
    assert len(packed) == (len(ids) * width + 7) // 8
    assert (packing.unpack(packed, width, 0, len(ids)) == ids).all()
    assert (packing.unpack(packed, width, 1234, 99) == ids[1234:1333]).all()


def test_pieces_encode_as_whole_texts():
    """Texts of characters at which words begin or end, in every order."""
    rng, encoder, tokenizer = random.Random(7), encoding.TextEncoder(Path(FILE).read_text()), Tokenizer.from_file(FILE)
    signs = [" ", "  ", "\n", "\n\n", "\t", ".", "'s", "'", '"', "(", "a", "To", "é", "É", "Ā", "ǆ", "ſ", "×", "µ", "7", "中", "\u00a0", "\u3000", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(20_000)]
    for first, ids, counts in encoder(pa.array(texts, pa.large_string())):
        for row, own in enumerate(np.split(ids, np.cumsum(counts)[:-1]), first):
            assert own.tolist() == tokenizer.encode(texts[row], add_special_tokens=False).ids, texts[row]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_written_ids_are_the_tokenizers(spark, scratch, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [prose(1, 200), *ODD, "it's <|endoftext|> l'été, a  b…, don't!!", "\tx \r\n 12 a1", prose(2, 50)]
    tokens.write_tokens(frame(spark, texts, extra="shard").orderBy("text"), f"{scratch}/t", file, end_id=2)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    everything = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        everything.append(ids)
        start += len(ids)
    assert sorted(map(tuple, tokens.read_documents(spark, f"{scratch}/t").collect())) == expected
    assert (tokens.read_range(spark, f"{scratch}/t", 100, 50) == np.concatenate(everything)[100:150]).all()


def test_no_documents(spark, scratch):
    tokens.write_tokens(spark.createDataFrame([], DOCS), f"{scratch}/t", FILE, end_id=2)
    assert tokens.read_documents(spark, f"{scratch}/t").collect() == []
