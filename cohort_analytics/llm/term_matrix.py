"""A sparse document-term matrix of a corpus, in compressed-row shards with one dictionary for all.

Each shard holds a run of documents: ``starts`` says where each document's entries begin,
``columns`` and ``counts`` hold its distinct words and how often they occur. A shard first numbers
its own words. These are dealt out by a hash to the tasks that keep the dictionary, which give each
distinct word one number for the whole corpus. So a word crosses the network once a shard, however
often it occurs, many words to a row; the entries themselves stay where they are, and no task or
broadcast ever holds the whole dictionary.

Words are runs of bytes other than ASCII white space, compared exactly.

Runs of numbers are stored as bytes (``pack``), since a table with an array element for each entry
takes Spark far longer to write and read than the words take to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..sources.sinks import materialize
from .text import SPACE, hash_spans, in_short_batches, list_array, text_slices, word_spans

SHARD_BYTES = 1 << 22
TASK_WORDS = 1 << 19


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs, which the first byte tells."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8)
    width = int(data[0])
    numbers = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    numbers[:, :width] = data[1:].reshape(len(numbers), width)
    return numbers.view("<i8").ravel()


def spelled(letters: bytes | pa.Buffer, lengths: np.ndarray) -> pa.LargeStringArray:
    """Words from their UTF-8 bytes, one after another, and the length of each."""
    bounds = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])


def count_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Starts, columns and counts of the documents in a run of bytes, and the words of the columns."""
    begin, end, first = word_spans(data, offsets)
    bounds = np.append(0, np.cumsum(end - begin))
    words = pa.Array.from_buffers(pa.large_string(), len(begin),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(data[~SPACE[data]])]).dictionary_encode()
    size = max(1, len(words.dictionary))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    cells, counts = np.unique(rows * size + words.indices.to_numpy(), return_counts=True)
    return np.searchsorted(cells, np.arange(len(offsets)) * size), cells % size, counts, words.dictionary


def local_shards(docs: DataFrame, text: str, shard_bytes: int, bytes_in: dict[str, np.ndarray]) -> DataFrame:
    """Shards whose columns are numbered by their own words (``letters``, ``lengths``, and how many: ``n_columns``).

    The other columns of ``docs`` are in ``rows``, with the number of the text's bytes in each set of ``bytes_in``.
    """
    kept = [c for c in docs.columns if c != text]
    row = StructType([*[docs.schema[c] for c in kept], *[StructField(name, LongType()) for name in bytes_in]])
    schema = StructType([StructField("rows", ArrayType(row)), *StructType.fromDDL(
        "starts array<int>, columns binary, counts binary, letters binary, lengths binary, n_columns bigint")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            added = batch.column(len(kept)).nbytes
            if held and size + added > shard_bytes:
                yield from shards(held)
                held, size = [], 0
            held.append(batch)
            size += added
        if held:
            yield from shards(held)
        pa.default_memory_pool().release_unused()

    def shards(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        texts = pa.concat_arrays([b.column(len(kept)).cast(pa.large_string()) for b in held])
        for first, end, data, offsets in text_slices(texts, shard_bytes):
            starts, columns, counts, words = count_words(data, offsets)
            part = table.slice(first, end - first).select(kept).combine_chunks()
            found = [pa.array(np.diff(np.append(0, np.cumsum(among[data], dtype=np.int64))[offsets])) for among in bytes_in.values()]
            rows = pa.StructArray.from_arrays([*[c.chunk(0) for c in part.columns], *found], names=row.fieldNames())
            letters, bounds = letters_of(words)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), list_array([starts], pa.int32()),
                 *[pa.array([x], pa.binary()) for x in (pack(columns), pack(counts), letters.tobytes(), pack(np.diff(bounds)))],
                 pa.array([len(words)])], names=schema.fieldNames())

    return in_short_batches(docs.select(*[F.col(f"`{c}`") for c in [*kept, text]])).mapInArrow(build, schema)


def dealt_words(shards: DataFrame, tasks: int) -> DataFrame:
    """(task, shard, places, letters, lengths): the words of each shard, dealt out to tasks by their hash."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, letters, lengths in zip(*batch.columns):
                words = spelled(letters.as_buffer(), unpack(lengths))
                if not len(words):
                    continue
                data, offsets = letters_of(words)
                task = (hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                data, offsets = letters_of(words.take(pa.array(order)))
                used, first = np.unique(task[order], return_index=True)
                runs, sizes = list(zip(first, np.append(first[1:], len(words)))), np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array([shard.as_py()] * len(used), pa.int64()),
                     pa.array([pack(order[a:b]) for a, b in runs]),
                     pa.array([data[offsets[a]:offsets[b]].tobytes() for a, b in runs]),
                     pa.array([pack(sizes[a:b]) for a, b in runs])],
                    names=["task", "shard", "places", "letters", "lengths"])

    return shards.select("shard", "letters", "lengths").mapInArrow(
        deal, "task bigint, shard bigint, places binary, letters binary, lengths binary")


def letters_of(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, which has no nulls, and where each text starts in them."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def numbered_words(dealt: DataFrame, tasks: int) -> DataFrame:
    """(shard, places, columns, new, words): the number of each word for the whole corpus.

    Rows with a shard tell which ``columns`` its ``places`` have. Rows without one list ``new`` numbers and their ``words``.
    """
    bits = max(12, tasks.bit_length())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = TaskContext.get().partitionId(), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = [unpack(x) for x in batch["lengths"]]
            coded = spelled(b"".join(batch["letters"].to_pylist()), np.concatenate(lengths)).dictionary_encode()
            before = len(known)
            numbers = np.array([known.setdefault(w, len(known)) for w in coded.dictionary.to_pylist()], np.int64)
            new = numbers >= before
            numbers = numbers << bits | own
            parts = np.split(numbers[coded.indices.to_numpy()], np.cumsum([len(x) for x in lengths])[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["places"], pa.array([pack(x) for x in parts]),
                 pa.nulls(len(batch), pa.list_(pa.int64())), pa.nulls(len(batch), pa.list_(pa.string()))], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), list_array([numbers[new]], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, int(new.sum())], pa.int32()),
                                          coded.dictionary.filter(pa.array(new)).cast(pa.string()))], names=names)

    names = ["shard", "places", "columns", "new", "words"]
    return (dealt.repartition(tasks, "task").select("shard", "places", "letters", "lengths")
            .mapInArrow(number, "shard bigint, places binary, columns binary, new array<bigint>, words array<string>"))


@dataclass
class TermMatrix:
    """A stored matrix.

    ``shards`` holds ``shard``, ``rows`` (the other columns of the documents, one struct each), ``starts`` (one
    more than rows), and packed ``columns`` and ``counts``. ``columns`` are places among the shard's words, for which
    ``numbers`` (shard, places, columns) has the numbers of the ``dictionary`` (column, word).
    """

    shards: DataFrame
    numbers: DataFrame
    dictionary: DataFrame

    def with_dictionary_numbers(self) -> DataFrame:
        """The shards with ``columns`` in numbers of the dictionary, for work that compares words across shards."""
        parts = self.numbers.groupBy("shard").agg(F.collect_list(F.struct("places", "columns")).alias("numbers"))
        joined = self.shards.join(parts, "shard", "left").select("rows", "starts", "columns", "counts", "numbers")
        schema = StructType([*joined.schema.fields[:2], *StructType.fromDDL("columns array<bigint>, counts array<int>")])

        def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = []
                for own, numbers in zip(batch["columns"], batch["numbers"]):
                    own = unpack(own)
                    table = np.zeros(own.max(initial=-1) + 1, np.int64)
                    for part in numbers.values if len(own) else []:
                        table[unpack(part["places"])] = unpack(part["columns"])
                    columns.append(table[own])
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"], batch["starts"], list_array(columns, pa.int64()),
                     list_array([unpack(c) for c in batch["counts"]], pa.int32())], names=schema.fieldNames())

        return joined.mapInArrow(renumber, schema)


def term_matrix(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES,
                bytes_in: dict[str, np.ndarray] | None = None) -> TermMatrix:
    """Store the matrix of whole texts.

    Null texts count as empty and have no entries; repeated documents are rows of their own. A document longer
    than ``shard_bytes`` is a shard by itself. For each name in ``bytes_in``, a set of byte values as 256 booleans,
    the rows also have the number of such bytes in the text.
    """
    shards = materialize(local_shards(docs, text, shard_bytes, bytes_in or {}).withColumn("shard", F.monotonically_increasing_id()), "shards")
    words = shards.agg(F.sum("n_columns")).first()[0] or 0
    tasks = words // TASK_WORDS + 1
    numbered = materialize(numbered_words(dealt_words(shards, tasks), tasks), "numbered_words")
    return TermMatrix(
        shards.drop("letters", "lengths", "n_columns"), numbered.where("shard is not null").drop("new", "words"),
        numbered.where("shard is null").select(F.inline(F.arrays_zip("new", "words")).alias("column", "word")))


def row_totals(shards: DataFrame) -> DataFrame:
    """The columns of ``rows`` with ``n_words`` (sum of the row) and ``n_distinct`` (its entries)."""
    fields = shards.schema["rows"].dataType.elementType
    names = [f.name for f in fields if f.name not in ("n_words", "n_distinct")]
    schema = StructType([*[fields[n] for n in names], *StructType.fromDDL("n_words bigint, n_distinct bigint")])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns):
                rows, starts = rows.values, starts.values.to_numpy()
                sums = np.append(0, np.cumsum(unpack(counts)))[starts]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.field(n) for n in names], pa.array(np.diff(sums)), pa.array(np.diff(starts).astype(np.int64))],
                    names=schema.fieldNames())

    return shards.select("rows", "starts", "counts").mapInArrow(total, schema)
