"""Text columns as numpy arrays: words, their hashes and shingles, many documents at a time.

An Arrow text column already is one byte buffer with offsets, so a whole slice of
documents is split into words and hashed by a few array operations. A slice holds
about ``SLICE_BYTES``; one longer document is a slice of its own.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Their
hashes are 64 bits wide: among n distinct words two collide with probability
n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
BATCH_ROWS = 500

_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def in_short_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs`` after lowering its session's rows per Arrow batch to ``BATCH_ROWS``.

    Spark's default of 10,000 rows suits numbers; as many texts take hundreds of MB in a worker.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def text_slices(column: pa.Array, target: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    power[0] = inverse[0] = 1
    return np.cumprod(power, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each document."""
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the index of the first word of each document."""
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(LOWER[data], starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its runs of ``width`` words.

    A document of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    runs = max(0, len(words) - width + 1)
    hashed = np.zeros(runs, np.uint64)
    for j in range(width):
        hashed = hashed * step + words[j:j + runs]
    hashed = mix(hashed)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(hashed[a:b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * step + w
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def add_from_text(docs: DataFrame, text: str, compute: Callable[..., list[pa.Array]], added: str,
                  keep: list[str] | None = None, inputs: list[str] | None = None) -> DataFrame:
    """Return the ``keep`` columns of ``docs`` (default: all) with what ``compute`` makes of the text.

    ``compute`` gets the text column of an Arrow batch, and the ``inputs`` columns after it, and
    returns one array per column declared in ``added``. Input columns of those names are replaced.
    """
    fields = StructType.fromDDL(added)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in fields.fieldNames()]
    inputs = inputs or []
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text"),
                         *[F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(inputs)])
    schema = StructType([*[docs.schema[c] for c in keep], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            out = compute(*columns[len(keep):])
            yield pa.RecordBatch.from_arrays(columns[:len(keep)] + out, names=schema.fieldNames())
            del batch, columns, out
        pa.default_memory_pool().release_unused()  # idle workers hold no buffers

    return in_short_batches(source).mapInArrow(run, schema)
