import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkworks.llm.packing import default_vocabulary, pack_sequences, packed_documents


@pytest.fixture(scope="module")
def encode():
    """The same vocabulary in another library, as the reference."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequences(rows, length):
    """Sequences are gapless from 0, and all but the last are full."""
    rows = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    sequences = []
    for number, pieces in groupby(rows, key=lambda r: r.sequence_id):
        at = 0
        for r in pieces:
            assert r.offset == at and r.length > 0
            at += r.length
        sequences.append((number, at))
    assert [n for n, _ in sequences] == list(range(len(sequences)))
    assert all(at == length for _, at in sequences[:-1])


def test_pieces_join_to_the_texts_again(spark, encode):
    draw = random.Random(1)
    parts = ["word", " don't", " 12", "\n", "\n\n ", "   ", "é", "日本", "<|endoftext|>", "!?", "\t", " x"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 30, 900]))) for _ in range(120)]
    texts += [None, "", " " * 30_000, " " * 12_000 + "<|endoftext|>" + " " * 11_000 + "a", "a" + "\n " * 20_000 + "b", "x" + " " * 12_000, "　" * 11_000 + "y", texts[3], texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    rows = pack_sequences(docs, default_vocabulary(), 64).collect()
    check_sequences(rows, 64)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        assert ids == encode(text)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids) for r in pieces)


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).collect() == []


def test_document_query(spark, odd_dir):
    rows = packed_documents(spark, odd_dir).collect()
    check_sequences(rows, 2048)
    assert len([r for r in rows if r.start == 0]) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
