"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

Reading one more character changes the number of tokens of the text so far by a
small amount, and which amount depends on a bounded stretch of the past only: on
the pieces that could still grow and on the last token at each place inside
them.  These are the states; each transition holds the next state and the change
in the count.  States are compiled when a text first reaches them.

A text is cut into chunks.  A chunk's state map says what it does to any state
it is entered with; since no piece runs across the start of a word, a chunk
that holds such a start ends in one state however it was entered.  So a map is
short (the characters up to the first word start, the tokens from there on, the
characters of the last word), joining two maps is associative, and pairwise
joins over neighbouring chunks, level by level, give the count of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1 << 14
# Compiled states and counted words are dropped beyond so many and built anew when needed.
MOST_STATES = 400_000
MOST_WORDS = 250_000
SPACE = "▁"


class Transducer:
    """Counts tokens of words; a word is a run of word-start marks and what follows it.

    ``pieces`` maps each piece to its rank (lower merges first).  A character
    that is no piece costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, int]):
        self.pieces = pieces
        self.starts = {piece[:k] for piece in pieces for k in range(1, len(piece))}
        self.joined: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state is (suffix that pieces could still grow from, (last piece, count) at each place in it
        # where a piece could start that is still growing, else None).
        self.states: dict[tuple, int] = {}
        self.contents: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.words = WordCounts(self)
        self.same: dict[tuple, tuple] = {}
        self.state(("", (("", 0),)))

    def state(self, content: tuple) -> int:
        found = self.states.get(content)
        if found is None:
            found = self.states[content] = len(self.contents)
            self.contents.append(content)
            self.moves.append({})
        return found

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from single characters ends in exactly these two pieces."""
        key = left, right
        found = self.joined.get(key)
        if found is None:
            if len(self.joined) > MOST_WORDS:
                self.joined.clear()
            found = self.joined[key] = self.merge(left + right) == [left, right]
        return found

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by the merge rule: lowest rank first, then leftmost."""
        parts = list(text)
        while True:
            ranks = [(self.pieces[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not ranks:
                return parts
            at = min(ranks)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """Transition from ``state`` on ``char``: the next state and the change in the count."""
        suffix, places = self.contents[state]
        text = suffix + char
        # places[k] belongs to the place before text[k]; the last piece ending after char
        # is the one that stands next to the piece before it.
        for k in range(len(text)):
            piece = text[k:]
            if places[k] is None or (len(piece) > 1 and piece not in self.pieces):
                continue
            before, count = places[k]
            if before and not self.side_by_side(before, piece):
                continue
            if len(piece) > 1 and self.merge(piece) != [piece]:
                continue
            cost = 1 if piece in self.pieces else len(piece.encode())
            places = (*places, (piece, count + cost))
            break
        change = places[-1][1] - places[-2][1]
        keep = next((k for k in range(len(text)) if text[k:] in self.starts), len(text))
        base, same = places[-1][1], self.same.setdefault
        content = text[keep:], tuple(
            same(place := (places[k][0], places[k][1] - base), place) if k == len(text) or text[k:] in self.starts else None
            for k in range(keep, len(text) + 1)
        )
        move = self.moves[state][char] = self.state(content), change
        return move

    def count(self, word: str) -> int:
        """Tokens of one word, read from its first character on."""
        if len(self.contents) > MOST_STATES:
            self.reset()
        total = state = 0
        for char in word:
            move = self.moves[state].get(char) or self.compile(state, char)
            state = move[0]
            total += move[1]
        return total


class WordCounts(dict):
    """Tokens of words already read, by what follows their one word-start mark."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        total = self[word] = self.transducer.count(SPACE + word)
        return total


class ChunkMap(NamedTuple):
    """What a chunk does: characters before its first word start, then tokens, then an open word.

    ``tokens`` is None if the chunk has no word start; then ``head`` is all of it.
    """

    head: str
    tokens: int | None = None
    tail: str = ""


_WORD = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


def chunk_map(transducer: Transducer, chunk: str, after_space: bool) -> ChunkMap:
    """State map of a chunk; ``after_space`` tells whether the character before it is a word-start mark."""
    first = 0
    if after_space or not chunk.startswith(SPACE):
        found = _WORD.search(chunk)
        if not found:
            return ChunkMap(chunk)
        first = found.start()
    body = chunk[first:]
    words = [w[1:] for w in _WORD.split(body)] if SPACE + SPACE in body else body[1:].split(SPACE)
    last = words.pop()
    return ChunkMap(chunk[:first], sum(map(transducer.words.__getitem__, words)), SPACE + last)


def join_maps(transducer: Transducer, left: ChunkMap, right: ChunkMap) -> ChunkMap:
    if left.tokens is None:
        return ChunkMap(left.head + right.head, right.tokens, right.tail)
    if right.tokens is None:
        return ChunkMap(left.head, left.tokens, left.tail + right.head)
    return ChunkMap(left.head, left.tokens + transducer.words[left.tail[1:] + right.head] + right.tokens, right.tail)


def count_text(transducer: Transducer, text: str) -> int:
    """Tokens of a whole text, from the maps of its chunks joined pairwise, level by level."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    maps = [
        chunk_map(transducer, text[at : at + CHUNK], at > 0 and text[at - 1] == SPACE)
        for at in range(0, len(text), CHUNK)
    ]
    while len(maps) > 1:
        pairs = [join_maps(transducer, a, b) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[len(pairs) * 2 :]
    # The text starts with a mark, so its map has no head.
    return maps[0].tokens + transducer.words[maps[0].tail[1:]]


def read_pieces(model: bytes) -> dict[str, int]:
    """Mergeable pieces of a sentencepiece BPE model with their ranks.

    Only models that keep the text as it is (no normalisation but the mark for
    spaces and one in front), fall back to bytes and have no piece across the
    start of a word can be counted so; others raise ``ValueError``.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rule = proto.normalizer_spec
    pieces = [p for p in proto.pieces if p.type == p.NORMAL]
    if (
        proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
        or rule.precompiled_charsmap or rule.remove_extra_whitespaces or not rule.add_dummy_prefix
        or any(p.type == p.USER_DEFINED for p in proto.pieces) or any(SPACE in p.piece.lstrip(SPACE) for p in pieces)
    ):
        raise ValueError("this model's rules can't be compiled: see read_pieces")
    ordered = sorted(pieces, key=lambda p: -p.score)
    return {p.piece: rank for rank, p in enumerate(ordered)}


_compiled: dict[int, Transducer] = {}


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each text under a sentencepiece BPE model; null and empty texts have 0."""
    pieces = read_pieces(model)
    key = hash(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One transducer for each worker process, so that later tasks find its states.
        if key not in _compiled:
            _compiled.clear()
            _compiled[key] = Transducer(pieces)
        for batch in batches:
            counts = np.fromiter((count_text(_compiled[key], x.as_py() or "") for x in batch), np.int64, len(batch))
            yield pa.array(counts)

    return count(text)
