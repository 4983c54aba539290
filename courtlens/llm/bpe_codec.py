"""Byte-level BPE encoding that reuses chunks shared between documents.

A rolling hash over the bytes cuts every text where its last few bytes say so,
so a passage that many documents share is cut alike in all of them.  Each
different chunk is encoded once in a worker process (as long as its bounded store
holds it) and then reused.  Tokens next to a cut may differ from those of the whole
text.  They are repaired: the text around the cut is encoded again, out to the
nearest places on both sides where a word ends before white space; there every
encoding has a token boundary, and the token lengths must agree with it, else
the stretch grows to the next such place beyond the chunk.

The result is the one the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlens.llm.words import blocks

# Bytes that decide on a cut, mean chunk size (a power of two) and smallest one.
HASHED = 16
MEAN_CHUNK = 2048
LEAST_CHUNK = 512
# Bytes of chunks that a worker keeps for reuse.
KEPT_BYTES = 8 << 20

_VALUES = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)
# How byte-level vocabularies of this kind cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(rb"(?<=[!-~])[ \n]")
# White space in runs so long that the search for words would give up.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def cuts(data: np.ndarray) -> list[int]:
    """Places where the rolling hash of the ``HASHED`` bytes before them cuts the text."""
    total, width, base = _VALUES[data], 1, 0x9E3779B1
    while width < HASHED and len(total) > width:
        # total[i] covers the `width` bytes up to i; joined with the ones before, twice as many.
        total = total + np.concatenate([np.zeros(width, np.uint32), total[:-width] * np.uint32(base)])
        width, base = 2 * width, base * base % 2**32
    places = np.flatnonzero(total < 2**32 // MEAN_CHUNK) + 1
    places = places[places < len(data)]
    places = places[(data[places] & 0xC0) != 0x80]
    out, last = [], 0
    for place in places.tolist():
        if place - last >= LEAST_CHUNK:
            out.append(place)
            last = place
    return out


class Codec:
    """Encoder and decoder of one byte-level BPE vocabulary (the JSON of the tokenizers library)."""

    def __init__(self, vocabulary: str):
        import tiktoken

        rules = json.loads(vocabulary)
        ids, special = rules["model"]["vocab"], {t["content"]: t["id"] for t in rules["added_tokens"]}
        merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in rules["model"]["merges"]]
        if merged != sorted(merged) or rules["normalizer"] or rules["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies in merge order, without a normalizer, can be used")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): k for token, k in ids.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, k in [*ranks.items(), *((name.encode(), k) for name, k in special.items())]:
            self.bytes_of[k] = token
        self.lengths = np.array([len(x) for x in self.bytes_of])
        self.vocabulary, self.special = vocabulary, tuple(special)
        self.kept: dict[bytes, np.ndarray] = {}
        self.kept_bytes = 0

    def encode_plain(self, text: bytes, special: bool = True) -> np.ndarray:
        """Ids of a text encoded in one go; ``special`` tells whether special tokens in it are recognised."""
        known = "all" if special else set()
        text, parts, done = text.decode(), [], 0
        for run in _LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
            # The run is one word, without its last character where other text follows.
            last = run.end() == len(text) or (special and text.startswith(self.special, run.end()))
            end = run.end() if last else run.end() - 1
            parts.append(self.encoding.encode_to_numpy(text[done : run.start()], allowed_special=known, disallowed_special=()))
            parts.append(self.encode_word(text[run.start() : end]))
            done = end
        parts.append(self.encoding.encode_to_numpy(text[done:], allowed_special=known, disallowed_special=()))
        return np.concatenate(parts).astype(np.int32)

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of one very long word; rare, so its encoder is made when needed."""
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(self.vocabulary).encode(word, add_special_tokens=False).ids, np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.kept_bytes > KEPT_BYTES:
            self.kept, self.kept_bytes = {}, 0
        none, out = np.zeros(0, np.int32), []
        for text in texts:
            chunks = self.split(text)
            for chunk in chunks:
                if chunk not in self.kept:
                    self.kept[chunk] = self.encode_plain(chunk)
                    self.kept_bytes += len(chunk)
            parts = (self.encode_plain(x) if isinstance(x, bytes) else x for x in self.repair(text, chunks))
            out.append(np.concatenate([none, *parts]))
        return out

    def split(self, text: bytes) -> list[bytes]:
        places = [0, *cuts(np.frombuffer(text, np.uint8)), len(text)]
        return [text[a:b] for a, b in zip(places, places[1:])]

    def repair(self, text: bytes, chunks: list[bytes]) -> list[np.ndarray | bytes]:
        """Kept ids of the chunks' inner parts, and between them the stretches to encode again."""
        out: list[np.ndarray | bytes] = []
        at = done = 0  # where the chunk starts; up to where the text is covered
        for k, chunk in enumerate(chunks):
            ids = self.kept[chunk]
            # Places in this chunk from and up to which its own tokens hold.
            first = _SAFE.search(chunk) if k else None
            low = first.start() if first else 0
            high = len(chunk)
            if k < len(chunks) - 1:
                high = max(chunk.rfind(b" "), chunk.rfind(b"\n"))
                while high > 0 and not _SAFE.match(chunk, high):
                    high = max(chunk.rfind(b" ", 0, high), chunk.rfind(b"\n", 0, high))
            if (first or not k) and low < high:
                ends = np.cumsum(self.lengths[ids])
                a, b = np.searchsorted(ends, [low, high], side="left") + 1
                a = a if low else 0
                if (not low or ends[a - 1] == low) and ends[b - 1] == high:
                    if done < at + low:
                        out.append(text[done : at + low])
                    out.append(ids[a:b])
                    done = at + high
            at += len(chunk)
        if done < len(text):
            out.append(text[done:])
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


_codecs: dict[int, Codec] = {}


def codec_of(vocabulary: str) -> Codec:
    """The worker process's one codec for a vocabulary."""
    key = hash(vocabulary)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def bpe_encode(text: Column, vocabulary: str) -> Column:
    """Column ``array<int>``: token ids of each whole text; null and empty texts have none.

    ``vocabulary`` is the JSON text of a byte-level tokenizer.  Its special
    tokens are recognised where they stand in a text, and none is added.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                ids = codec.encode(block.cast(pa.large_binary()).to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    return encode(text)


def round_trips(batches: Iterator[pa.Array], vocabulary: str) -> Iterator[pa.StructArray]:
    """Token ids of texts and what they decode to; each block goes out by itself, so the tokens of a whole batch are never held."""
    codec = codec_of(vocabulary)
    for batch in batches:
        for block in blocks(batch):
            ids = codec.encode(block.cast(pa.large_binary()).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), pa.array(map(codec.decode, ids), pa.string())]
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])
    codec.kept, codec.kept_bytes = {}, 0
    pa.default_memory_pool().release_unused()


def bpe_round_trip(text: Column, vocabulary: str) -> Column:
    """Column ``struct<ids, decoded>``: ``bpe_encode`` of each text and ``bpe_decode`` of that, in one pass.

    The store of chunks is emptied when a task ends, so idle workers hold none.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from round_trips(batches, vocabulary)

    return run(text)


def bpe_decode(ids: Column, vocabulary: str) -> Column:
    """Column ``string``: the text that token ids stand for, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(vocabulary)
        for batch in batches:
            yield pa.array([None if not x.is_valid else codec.decode(x.values.to_numpy(zero_copy_only=False)) for x in batch], pa.string())

    return decode(ids)
