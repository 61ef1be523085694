"""BPE encoding and decoding of whole documents, in fragments that no token can span.

Two bytes that stand next to each other in no token of a vocabulary are never merged, so a text
can be cut between them: encoding both sides on their own and joining the ids gives the ids of the
whole. Such places are frequent (a letter before a space, say), which leaves fragments of about a
word. The same fragments recur in all documents, so each worker encodes a distinct one once.

A tokenizer first splits a text by a pattern, and a cut must not change that split either. So there
is none after white space or before an apostrophe, and the byte pairs of contractions and of special
tokens count as spanned. What remains either is a boundary of the pattern already or lies inside a
run of letters, digits or signs, whose two parts the pattern matches like the whole.

Ids are kept as training shards store them: 4 bytes each, least significant first. Read them with
``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .text import add_from_text, text_slices

SLICE_BYTES = 1 << 20
CACHED_FRAGMENTS = 1 << 18
CACHED_LENGTH = 48

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# White space beyond ASCII, in UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                         0x205F, 0x3000)]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: visible Latin-1 characters stand
    for themselves, all other bytes for the characters from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class FragmentTokenizer:
    """A byte-level BPE tokenizer file that travels to the workers as text and is built once in each.

    The file must split texts by the byte-level pattern, without a normalizer or a prefix space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        settings = json.loads(self.source)
        split = settings["pre_tokenizer"] or {}
        if (settings["model"]["type"], split.get("type")) != ("BPE", "ByteLevel") or settings["normalizer"] \
                or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        settings["truncation"] = settings["padding"] = None
        letters = byte_letters()
        tokens = {i: bytes(map(letters.__getitem__, t)) for t, i in settings["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        self.cuts = cut_table([*tokens.values(), *CONTRACTIONS])
        # The bytes of all tokens, one after another, and their lengths; an empty one for unknown ids ends them.
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 2)]
        self.bytes, self.lengths = np.frombuffer(b"".join(ordered), np.uint8), np.array([*map(len, ordered)])
        self.source = json.dumps(settings)
        self.key = hash(self.source)

    def encode(self, fragments: list[bytes]) -> list[np.ndarray]:
        """Ids of each fragment; short ones are remembered by the worker."""
        if self.key not in _BUILT:
            _BUILT[self.key] = Tokenizer.from_str(self.source), {}
        tokenizer, known = _BUILT[self.key]
        new = [f for f in fragments if f not in known]
        # One thread, as a task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoded = tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
        fresh = {f: np.array(e.ids, "<u4") for f, e in zip(new, encoded)}
        found = [fresh[f] if f in fresh else known[f] for f in fragments]
        if len(known) > CACHED_FRAGMENTS:
            known.clear()
        known.update((f, ids) for f, ids in fresh.items() if len(f) <= CACHED_LENGTH)
        return found


_BUILT: dict[int, tuple[Tokenizer, dict[bytes, np.ndarray]]] = {}


def cut_table(tokens: list[bytes]) -> np.ndarray:
    """Whether a text may be cut between two bytes, at 256 * first + second."""
    cut = np.ones((256, 256), bool)
    for token in tokens:
        pairs = np.frombuffer(token, np.uint8)
        cut[pairs[:-1], pairs[1:]] = False
    cut[:, 0x80:0xC0] = False  # inside a character
    cut[:, ord("'")] = False
    cut[[*range(9, 14), *range(28, 33)]] = False  # after white space
    return cut.ravel()


def forced_cuts(data: np.ndarray, table: np.ndarray, step: int = SLICE_BYTES) -> np.ndarray:
    """Places in UTF-8 ``data`` at which it can be cut, in order."""
    found = []
    for start in range(0, len(data) - 1, step):
        left, right = data[start:start + step], data[start + 1:start + step + 1]
        pairs = left[:len(right)].astype(np.uint16) << 8 | right
        found.append(np.flatnonzero(table[pairs]) + start + 1)
    places = np.concatenate(found) if found else np.zeros(0, np.int64)
    wide = places[data[places - 1] >= 0x80]
    after_space = np.zeros(len(wide), bool)
    for space in WIDE_SPACES:
        same = wide >= len(space)
        for back, byte in enumerate(reversed(space), 1):
            same &= data[np.maximum(wide - back, 0)] == byte
        after_space |= same
    return np.setdiff1d(places, wide[after_space], assume_unique=True) if after_space.any() else places


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
           codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the parts of ``values`` that ``codes`` name by their place in ``starts`` and ``lengths``.

    Also returns where each of the joined parts starts, and the end.
    """
    sizes = lengths[codes]
    ends = np.append(0, np.cumsum(sizes))
    return values[np.repeat(starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def encode_fragments(docs: DataFrame, tokenizer: FragmentTokenizer, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each whole ``text`` as 4-byte numbers; null and empty texts have none.

    The names of special tokens in a text become these tokens, as in the tokenizer itself. Columns not
    in ``keep`` (default: all stay) are dropped; an input column ``ids`` is replaced. Rows are
    encoded one by one, so repeated rows and ids stay as they are.
    """
    def encode(texts: pa.Array) -> list[pa.Array]:
        out = []
        for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
            if not len(data):
                out += [b""] * (len(offsets) - 1)
                continue
            starts = np.union1d(forced_cuts(data, tokenizer.cuts), offsets[:-1][offsets[:-1] < len(data)])
            buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
            coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
            parts = tokenizer.encode(coded.dictionary.to_pylist())
            lengths = np.array([*map(len, parts)])
            ids, ends = gather(np.concatenate(parts), starts_of(lengths), lengths, coded.indices.to_numpy())
            ends = ends[np.searchsorted(starts, offsets)]
            out += [ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return [pa.array(out, pa.binary())]

    return add_from_text(docs, "text", encode, "ids binary", keep)


def decode_fragments(encoded: DataFrame, tokenizer: FragmentTokenizer, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``, special tokens included.

    Null counts as no tokens, ids outside the vocabulary are skipped, and bytes that form no
    character become U+FFFD.
    """
    def decode(ids: pa.Array) -> list[pa.Array]:
        starts, texts = starts_of(tokenizer.lengths), []
        for row in ids:
            codes = np.minimum(np.frombuffer(row.as_py() or b"", "<u4"), len(tokenizer.lengths) - 1)
            texts.append(gather(tokenizer.bytes, starts, tokenizer.lengths, codes)[0].tobytes()
                         .decode("utf-8", "replace"))
        return [pa.array(texts, pa.string())]

    return add_from_text(encoded, "ids", decode, "decoded string", keep)
