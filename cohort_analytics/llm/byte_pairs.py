"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into chunks that overlap, and each is split into pre-tokens on its own. A chunk
may begin inside a pre-token, but once two neighbours agree on one boundary they agree on all
later ones, since a match depends only on the text after its start. The text is cut at the first
such boundary in each overlap and the pieces are encoded; where two chunks never agree, as in a
very long word, they stay one piece. Decoding joins the bytes of the tokens.

The chunks of a text up to ``CHUNK`` characters are handled in one task. A longer one is first
cut in the same way into chunks of that size, which are spread over the cluster.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .text import add_from_text, list_array

CHUNK = 1 << 17
OVERLAP = 1 << 11
TASK_CHUNK = 1 << 12
TASK_OVERLAP = 1 << 7
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class BytePairs:
    """A vocabulary that travels to the workers as its ranks and is built once in each."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.key = hash((pattern, len(ranks), tuple(ranks.items())[-1]))

    def encoding(self) -> tiktoken.Encoding:
        if self.key not in _BUILT:
            _BUILT[self.key] = tiktoken.Encoding("bytes", pat_str=self.pattern, mergeable_ranks=self.ranks,
                                                 special_tokens={})
        return _BUILT[self.key]

    def encode(self, text: str | None, chunk: int = TASK_CHUNK, overlap: int = TASK_OVERLAP) -> np.ndarray:
        """Token ids of a text, encoded piece by piece; marks of special tokens in it are ordinary text."""
        if not text:
            return np.zeros(0, np.uint32)
        cuts = [*stitches(text, self.pattern, chunk, overlap), len(text)]
        return np.concatenate([self.encoding().encode_to_numpy(text[a:b], disallowed_special=())
                               for a, b in zip(cuts, cuts[1:])])

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token bytes one after another, and the start and length of each id's."""
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


_BUILT: dict[int, tiktoken.Encoding] = {}


@lru_cache(maxsize=4)
def _compiled(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


def boundaries(text: str, pattern: str, last: bool) -> list[int]:
    """Starts of the pre-tokens of a chunk at which a text can be cut.

    The last match may go on in the next chunk, so its end counts only at the text's end; nor does
    a start at the last character, as ``'l`` may turn out to be ``'ll``. A cut after white space
    could change how that white space is split, so it is none.
    """
    starts = [m.start() for m in _compiled(pattern).finditer(text)]
    if not last and starts and starts[-1] == len(text) - 1:
        starts.pop()
    return [s for s in starts if s == 0 or not text[s - 1].isspace()] + ([len(text)] if last else [])


def stitches(text: str, pattern: str, chunk: int, overlap: int) -> list[int]:
    """Where the pieces of a text begin: the first boundary that two neighbouring chunks share in each overlap."""
    cuts, before = [0], set()
    for start in range(0, len(text), chunk):
        places = boundaries(text[start:start + chunk + overlap], pattern, start + chunk >= len(text))
        met = next((p for p in places if p < overlap and start + p in before), None)
        if met is not None and cuts[-1] < start + met < len(text):
            cuts.append(start + met)
        before = {start + p for p in places[bisect_left(places, chunk):]}
    return cuts


def _encode_long(texts: DataFrame, pairs: BytePairs, chunk: int, overlap: int) -> DataFrame:
    """(text_key, ids) for distinct ``texts(text_key, text)`` that are longer than a chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for start in range(0, len(text), chunk):
                    part = text[start:start + chunk + overlap]
                    yield pa.RecordBatch.from_pydict(
                        {"text_key": [key], "start": pa.array([start], pa.int64()), "part": [part],
                         "last": [start + chunk >= len(text)]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                places = boundaries(row["part"], pairs.pattern, row["last"])
                rows.append(row | {"head": [row["start"] + p for p in places if p < overlap],
                                   "tail": [row["start"] + p for p in places if p >= chunk]})
            yield pa.RecordBatch.from_pylist(rows, schema=_SPLIT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for row in batch.to_pylist():
                parts = sorted(row["parts"], key=lambda p: p["start"])
                text = "".join(p["part"][:chunk] for p in parts[:-1]) + parts[-1]["part"]
                end = len(text) if row["end"] is None else row["end"] - parts[0]["start"]
                ids.append(pairs.encode(text[row["begin"] - parts[0]["start"]:end]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), list_array(ids, pa.int32())],
                                             ["text_key", "begin", "ids"])

    split_schema = "text_key string, start bigint, part string, last boolean, head array<bigint>, tail array<bigint>"
    chunks = materialize(texts.select("text_key", "text").mapInArrow(
        cut, "text_key string, start bigint, part string, last boolean")
        .repartition("text_key", "start").mapInArrow(split, split_schema), "chunks")
    before = chunks.select("text_key", (F.col("start") + chunk).alias("start"), F.col("tail").alias("before"))
    met = F.array_min(F.array_intersect("head", "before"))
    cuts = (chunks.select("text_key", "start", "head").join(before, ["text_key", "start"], "left")
            .select("text_key", "start", F.when(F.col("start") == 0, F.lit(0)).otherwise(met).alias("cut")))
    cuts = cuts.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "cut"))).alias("cuts"))
    pieces = cuts.select("text_key", F.explode(F.expr("filter(cuts, c -> c.cut is not null)")).alias("from"), "cuts")
    later = F.expr("get(filter(cuts, c -> c.cut is not null and c.start > from.start), 0)")
    pieces = pieces.select("text_key", F.col("from.start").alias("first"), F.col("from.cut").alias("begin"),
                           later.start.alias("until"), later.cut.alias("end"))
    held = (pieces.alias("p").join(chunks.select("text_key", "start", "part").alias("c"), "text_key")
            .where("start >= first and (until is null or start < until)")
            .groupBy("text_key", "begin", "end").agg(F.collect_list(F.struct("start", "part")).alias("parts")))
    encoded = held.select("text_key", "begin", "end", "parts").mapInArrow(
        encode, "text_key string, begin bigint, ids array<int>")
    return encoded.groupBy("text_key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("begin", "ids"))), lambda p: p.ids)).alias("ids"))


_SPLIT = pa.schema([("text_key", pa.string()), ("start", pa.int64()), ("part", pa.string()), ("last", pa.bool_()),
                    ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))])


def encode_documents(docs: DataFrame, pairs: BytePairs, chunk: int = CHUNK, overlap: int = OVERLAP,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each whole ``text``; null and empty texts have none.

    Columns not in ``keep`` (default: all stay) are dropped; an input column ``ids`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "ids"]
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = add_from_text(docs.where(~long), "text",
                          lambda texts: [list_array([pairs.encode(t.as_py()) for t in texts], pa.int32())],
                          "ids array<int>", keep)
    keyed = docs.where(long).withColumn("_key", F.sha2("text", 256))
    encoded = _encode_long(keyed.select(F.col("_key").alias("text_key"), "text").dropDuplicates(["text_key"]),
                           pairs, chunk, overlap)
    return short.unionByName(keyed.join(encoded, F.col("_key") == F.col("text_key"))
                             .select(*[keyed[c] for c in keep], encoded["ids"]))


def decode_documents(encoded: DataFrame, pairs: BytePairs, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``; null counts as no tokens."""
    def decode(ids: pa.Array) -> list[pa.Array]:
        data, starts, lengths = pairs.table()
        out = []
        for row in ids:
            tokens = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int64)
            sizes = lengths[tokens]
            shift = starts[tokens] - (np.cumsum(sizes) - sizes)
            out.append(data[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))].tobytes())
        return [pa.array(out, pa.binary())]

    return add_from_text(encoded, "ids", decode, "decoded binary", keep)
