"""Token sequences of one length: all documents concatenated and cut.

The first pass tokenizes every text once, stores the ids, and counts tokens
up to each document within its partition.  Prefix sums over the partitions'
totals then place every partition in one long row of tokens.  The second pass
cuts that row at fixed borders; a document that crosses a border gives one
record on either side.  Nothing is shuffled, and only the last sequence is
not full.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sparkworks.llm import words as W
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

#: How the vocabulary's training text was split: contractions, letters, digits, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that stand for one id wherever they occur.
SPECIAL = {"<|endoftext|>": 50256}
#: White space long enough to exhaust the splitter's stack.
LONG_SPACE = re.compile("[\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]{10000,}")


class Tokenizer:
    """A byte-level BPE vocabulary in rank format: base64 token and id on each line."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text; a special token in it has its own id and parts the text around it."""
        ids: list[int] = []
        for part in re.split(f"({'|'.join(map(re.escape, SPECIAL))})", text):
            ids += [SPECIAL[part]] if part in SPECIAL else self._ordinary(part)
        return ids

    def _ordinary(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # Before a word, the last space is split off to lead it.
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:space.start()])
            ids += self.encoding._encode_single_piece(text[space.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])


def tokenized(docs: DataFrame, vocabulary: str, end_id: int, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns with part, before (tokens of the partition's earlier
    rows), doc_tokens and ids (little-endian, 4 bytes each)."""
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        tokenizer, part, seen = Tokenizer(ranks.value), TaskContext.get().partitionId(), 0

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            nonlocal seen
            ids = [np.array([*tokenizer.encode(t or ""), end_id], "<u4") for t in rows.column("text").to_pylist()]
            counts = np.array([len(x) for x in ids])
            ends = seen + np.cumsum(counts)
            seen = int(ends[-1])
            return np.full(len(ids), part), ends - counts, counts, [x.tobytes() for x in ids]

        return compute

    return W.map_texts(docs, start, "part long, before long, doc_tokens long, ids binary", keep)


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    ``docs`` needs doc_id and text.  Each text's ids are followed by
    ``end_id``; a null or empty text is that id alone, and each repeated row
    is packed again.  Returns doc_id, start (the document's ids before the
    piece), length, ids_crc32, doc_tokens, sequence_id, offset (place in the
    sequence) and, if asked for, the ids."""
    spark = docs.sparkSession
    stored = materialize(tokenized(docs.select("doc_id", "text"), vocabulary, end_id, ("doc_id",)))
    totals = dict(stored.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens"))).toArrow().to_pandas().itertuples(index=False))
    parts = sorted(totals)
    bases = spark.sparkContext.broadcast(dict(zip(parts, accumulate((totals[p] for p in parts), initial=0), strict=False)))
    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([stored.schema["doc_id"], *[StructField(f, LongType()) for f in fields], *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                first = np.array([bases.value[p] for p in rows.column("part").to_pylist()]) + rows.column("before").to_numpy()
                count = rows.column("doc_tokens").to_numpy()
                sequences = (first + count - 1) // length - first // length + 1
                doc = np.repeat(np.arange(len(count)), sequences)
                sequence = W.ranges(first // length, sequences)
                begin = np.maximum(sequence * length, first[doc])
                end = np.minimum((sequence + 1) * length, (first + count)[doc])
                texts = rows.column("ids").to_pylist()
                ids = [texts[d][4 * a:4 * b] for d, a, b in zip(doc.tolist(), (begin - first[doc]).tolist(), (end - first[doc]).tolist(), strict=True)]
                columns = [begin - first[doc], end - begin, [zlib.crc32(x) for x in ids], count[doc], sequence, begin - sequence * length]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(end - begin)]), pa.int32()), np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(doc)), *[pa.array(c, pa.int64()) for c in columns], *[lists] * with_ids],
                                                 names=schema.fieldNames())

    return stored.mapInArrow(cut, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_sequences(read_table(spark, base_dir, "documents"), default_vocabulary(), with_ids=False)
