"""Words of whole texts as NumPy arrays.

A batch of texts is one run of UTF-8 bytes with offsets.  Words are maximal
runs of word bytes inside one text; every word gets a 64-bit hash, and runs
of words get a hash from those.  All work is vectorised over the batch, and a
batch is cut into slices that fit a processor's cache, so memory stays
bounded by the slice, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_GRAM = 0xD6E8FEB86659FD93


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(29))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE)) | _U(1)


class _Powers:
    """Powers of an odd number modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, _U)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, _U)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_inverse(_BASE))
_GRAM_UP, _GRAM_DOWN = _Powers(_GRAM), _Powers(_inverse(_GRAM))


def byte_set(spec: str) -> np.ndarray:
    """A table over the 256 byte values, true for the characters in ``spec``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(spec.encode("latin-1"), np.uint8)] = True
    return table


#: Words are what white space leaves: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~byte_set(" \t\n\v\f\r")
#: Words of ASCII letters and digits and anything beyond ASCII.
ALNUM = np.ones(256, bool)
ALNUM[:128] = [chr(b).isalnum() for b in range(128)]
#: Lower-cases A-Z only.
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32


@dataclass
class Words:
    """Words of the texts in one slice, in text order."""

    data: np.ndarray      # bytes of all texts, folded if asked for
    offsets: np.ndarray   # byte offset of each text, and the end
    start: np.ndarray     # byte offset of each word
    end: np.ndarray
    first: np.ndarray     # index of each text's first word, and the number of words

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODES[data] * _UP.upto(len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _DOWN.upto(len(data) + 1)[start] + (end - start).astype(_U))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` bytes of text, at least one
    row each: (rows, bytes, offsets).  A null text counts as empty."""
    at, column_at = 0, batch.schema.get_field_index(column)
    while at < batch.num_rows:
        texts = batch.column(column_at).slice(at)
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        rows = max(1, int(np.searchsorted(offsets, offsets[0] + limit, "right")) - 1)
        offsets = offsets[:rows + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        yield batch.slice(at, rows), data, offsets - offsets[0]
        at += rows


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    if fold:
        data = FOLD_ASCII[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # Texts follow each other without a gap: cut words that cross a border.
    cut = np.unique(offsets[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes; those that run over
    the end of a text are the caller's to leave out."""
    if len(words) < size:
        return np.zeros(0, _U)
    if size <= 8:
        powers = _GRAM_UP.upto(size)
        out = words[:len(words) - size + 1] * powers[0]
        for i in range(1, size):
            out += words[i:len(words) - size + 1 + i] * powers[i]
        return mix(out)
    start = np.arange(len(words) - size + 1)
    return run_hashes(words, start, start + size)


def run_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the word hashes in each run."""
    total = np.zeros(len(words) + 1, _U)
    np.cumsum(words * _GRAM_UP.upto(len(words)), out=total[1:])
    return mix((total[end] - total[start]) * _GRAM_DOWN.upto(len(words) + 1)[start] + (end - start).astype(_U))


def whole_grams(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of the ``size``-word runs that lie within one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``count[0]`` values, then the next."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - ends + count, count)


def covered(start: np.ndarray, length: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the runs."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def per_text(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive borders."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[borders])


def map_texts(docs: DataFrame, start: Callable[[], Callable], added: str, keep: Sequence[str], uses: Sequence[str] = (), limit: int = SLICE_BYTES) -> DataFrame:
    """Columns computed from the texts, slice by slice, beside kept columns.

    ``start`` is called once in each task and returns a function of (rows,
    bytes, offsets) that gives one array for each column of ``added``; rows hold the
    kept columns, ``uses`` and text.  An added column replaces a kept one of
    its name."""
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.fieldNames()]
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=limit):
                made = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(compute(rows, data, offsets), types, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + made, names=schema.fieldNames())

    return docs.select(*dict.fromkeys([*keep, *uses, "text"])).mapInArrow(run, schema)


def pack(docs: DataFrame) -> DataFrame:
    """``text`` beside a struct ``row`` of all other columns, so that no name
    in them can clash with one that an operator adds."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"), "text")


def unpack(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again; ``n_chars``, where present, follows the text."""
    out = packed.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def row_key(doc_id: Column) -> Column:
    """A key of 128 bits made from the content of id and text.  Rows that
    repeat both share it; equal keys stand for equal rows however many there
    are, so results can be joined back even after a lost task has been run again."""
    name, absent = doc_id.cast("string"), F.concat(F.isnull(doc_id).cast("string"), F.isnull("text").cast("string"))
    return F.unhex(F.md5(F.concat_ws(" ", absent, F.length(name), name, "text")))


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside each row's ``row_key``."""
    return docs.select(row_key(F.col("doc_id")).alias("row_key"), *columns)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``key`` so that none splits a group.

    Each has at least ``limit`` bytes, or what is left, and so is bounded by
    the largest group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            keys = batch.column(key).to_numpy()
            if held and sum(b.nbytes for b in held) >= limit and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.concat_batches(held)
                held = []
            # Cut where a group ends after the limit, else keep all of the batch.
            ends = np.flatnonzero(np.diff(keys)) + 1
            rows = max(1, int(len(keys) * limit / max(batch.nbytes, 1)))
            ends = ends[ends >= rows] if not held or sum(b.nbytes for b in held) < limit else ends
            cut = int(ends[0]) if len(ends) else len(keys)
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
    if held:
        yield pa.concat_batches(held)
