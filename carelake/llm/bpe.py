"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split before merging as the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` would split them.
Here a small automaton does it: every code point has a class, every class maps states to states,
and since such maps compose associatively, all positions of a batch are scanned in parallel.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tasks import in_batches, worker_table
from carelake.llm.words import chunks, texts_of

# Code points of the White_Space property.
WHITE_SPACE = [9, 10, 11, 12, 13, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of code points. GAP is white space before more of it or before the end of a text; LAST_* ends a
# run before something else. SHORT and LONG are apostrophes before s, t, m, d and before re, ve, ll.
OTHER, LETTER, NUMBER, GAP, LAST_SPACE, LAST_GAP, SHORT, LONG, PAD = range(9)
FRESH = 9  # added to the class of a text's first code point
# States: what the code points so far have begun. HELD is a space that joins what follows.
NOTHING, OTHERS, LETTERS, NUMBERS, GAPS, HELD, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """By class and state: the next state, and whether a piece begins at this code point."""
    goto, begins = np.zeros((2 * FRESH, 8), np.uint8), np.ones((2 * FRESH, 8), bool)
    enters = {OTHER: OTHERS, LETTER: LETTERS, NUMBER: NUMBERS, GAP: GAPS, LAST_SPACE: HELD, LAST_GAP: NOTHING, SHORT: ONE_MORE, LONG: TWO_MORE}
    for kind, state in enters.items():
        goto[[kind, kind + FRESH]] = state
    for kind, state in ((OTHER, OTHERS), (LETTER, LETTERS), (NUMBER, NUMBERS)):
        begins[kind, [state, HELD]] = False
    begins[GAP, GAPS] = False
    for kind in (SHORT, LONG):  # an apostrophe inside a run of symbols is one of them
        goto[kind, [OTHERS, HELD]], begins[kind, [OTHERS, HELD]] = OTHERS, False
    goto[LETTER, [ONE_MORE, TWO_MORE]], begins[LETTER, [ONE_MORE, TWO_MORE]] = [NOTHING, ONE_MORE], False
    goto[PAD] = np.arange(8)
    return goto, begins


GOTO, BEGINS = (table.tobytes().ljust(256) for table in _automaton())


def _look_up(table: bytes, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
    """``table[symbol, state]`` for arrays of bytes."""
    where = symbols * np.uint8(8) + states
    return np.frombuffer(where.tobytes().translate(table), np.uint8).reshape(where.shape)


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = GAP
    return table


def _states(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each symbol: scan blocks for all states, then compose the blocks."""
    rows = -(-len(symbols) // width)
    steps = np.full(rows * width, PAD, np.uint8)
    steps[:len(symbols)] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = _look_up(GOTO, step[:, None], maps)
    maps, reach = maps.copy(), 1
    while reach < rows:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = np.concatenate(([NOTHING], maps[:-1, NOTHING])).astype(np.uint8)
    out = np.empty_like(steps)
    for k, step in enumerate(steps):
        out[k] = state
        state = _look_up(GOTO, step, state)
    return out.T.reshape(-1)[:len(symbols)]


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions in consecutive UTF-8 texts at which a piece to encode begins."""
    if not len(data):
        return np.zeros(0, np.int64)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[points]
    first = np.zeros(len(points) + 3, bool)
    first[np.searchsorted(places, bounds)] = True
    first[len(points):] = True
    follows = np.zeros((2, len(points)), np.uint32)  # the next two code points of the same text
    follows[0, :-1] = points[1:]
    follows[0, first[1:-2]] = 0
    follows[1, :-2] = points[2:]
    follows[1, first[1:-2] | first[2:-1]] = 0
    gap = kinds == GAP
    last = gap & ~first[1:-2] & ~np.append(gap[1:], True)
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_GAP)
    quote = np.flatnonzero(points == ord("'"))
    one, two = follows[0, quote], follows[1, quote]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quote[((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))]] = LONG
    kinds += first[:len(points)] * np.uint8(FRESH)
    return places[_look_up(BEGINS, kinds, _states(kinds)).view(bool)]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The contents of a rank file: one token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def pair_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """For every two tokens that together are a third, ``left << 32 | right``: the rank of the third."""
    out = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                out[left << 32 | right] = rank
    return out


def merge(piece: bytes, ranks: dict[bytes, int], pairs: dict[int, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until none can be joined. Ranks are the ids."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    never, find = 1 << 31, pairs.get
    ids = [ranks[piece[i:i + 1]] for i in range(len(piece))]
    joined = [find(a << 32 | b, never) for a, b in zip(ids, ids[1:])]
    while joined and (least := min(joined)) < never:
        i = joined.index(least)
        ids[i] = least
        del ids[i + 1], joined[i]
        if i:
            joined[i - 1] = find(ids[i - 1] << 32 | least, never)
        if i < len(joined):
            joined[i] = find(least << 32 | ids[i + 1], never)
    return ids


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of neighbours, whose time stays near linear in the length."""
    end = [*range(1, len(piece) + 1), 0]  # by the start of each part; 0: no part starts here
    before = list(range(-1, len(piece)))
    heap = [(rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        for start, to in ((i, end[stop]), (before[i], stop)):
            if start >= 0 and to and (rank := ranks.get(piece[start:to])) is not None:
                heapq.heappush(heap, (rank, start, to))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class Cache(dict):
    """Merged pieces: the ids of all of them in one array, and by piece where its own begin."""

    def __init__(self, ranks: dict[bytes, int], pairs: dict[int, int]):
        self.ranks, self.pairs, self.ids, self.starts, self.size = ranks, pairs, array("i"), array("q", [0]), 0

    def __missing__(self, piece: bytes) -> int:
        self.ids.extend(merge(piece, self.ranks, self.pairs))
        self.starts.append(len(self.ids))
        self.size += 160 + 5 * len(piece)  # its bytes, ids and place in the table, at most
        self[piece] = len(self.starts) - 2
        return self[piece]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Decoder:
    """The bytes of each token of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: pa.ListArray, ends: pa.ListArray) -> pa.Array:
        """The bytes of each row's tokens, laid out by the token ends."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat, ends = ids.flatten().to_numpy().astype(np.int64), ends.flatten().to_numpy()
        upto = offsets - offsets[0]
        lengths = np.diff(ends, prepend=0).astype(np.int64)
        begun = upto[:-1][np.diff(upto) > 0]
        lengths[begun] = ends[begun]
        data = gather(self.bytes, self.starts[flat], lengths)
        bounds = np.concatenate(([0], np.cumsum(lengths)))[upto]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


class Encoder(Decoder):
    """Encodes batches. Merged pieces stay cached between chunks while they take less than ``keep`` bytes."""

    def __init__(self, ranks: dict[bytes, int], keep: int = 64 << 20):
        super().__init__(ranks)
        self.keep, self.cache = keep, Cache(ranks, pair_ranks(ranks))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, pa.Array, pa.Array]]:
        """For runs of texts: first, end, ids, and where in the text's bytes each token ends."""
        for first, end, texts in chunks(texts_of(column)):
            if self.cache.size > self.keep:
                self.cache = Cache(self.cache.ranks, self.cache.pairs)
            starts = piece_starts(texts.data, texts.bounds)
            data, cuts = texts.data.tobytes(), [*starts.tolist(), len(texts.data)]
            which = np.fromiter(map(self.cache.__getitem__, map(data.__getitem__, map(slice, cuts, cuts[1:]))), np.int64, len(starts))
            at = np.frombuffer(self.cache.starts, np.int64)
            counts = at[which + 1] - at[which]
            ids = gather(np.frombuffer(self.cache.ids, np.int32) if self.cache.ids else np.zeros(0, np.int32), at[which], counts)
            del at
            upto = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, texts.bounds)]
            ends = np.cumsum(self.lengths[ids]) - np.repeat(texts.bounds[:-1], np.diff(upto))
            offsets = pa.array(upto.astype(np.int32))
            yield first, end, pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32)))


def _encoder(ranks: bytes) -> Encoder:
    return Encoder(parse_ranks(ranks))


def _decoder(ranks: bytes) -> Decoder:
    return Decoder(parse_ranks(ranks))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each whole text, and where in its UTF-8 bytes each token ends.

    Returns key, ids and ends (arrays of int), one row for each input row. Null and empty texts
    have no tokens. Text that looks like a special token is ordinary text. The rank file is
    read by the driver and broadcast; its size is that of the vocabulary. Other columns are not read.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, ids, ends in worker_table(_encoder, ranks.value).encode(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], ids, ends], [key, "ids", "ends"])

    return in_batches(rows, work, f"`{key}` {rows.dtypes[0][1]}, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the column decoded (binary) to rows of :func:`encode`: the UTF-8 bytes of the text."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, ends = batch.column("ids"), batch.column("ends")
        for first, end in runs_of_tokens(ids):
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays([*part.columns, worker_table(_decoder, ranks.value).decode(ids[first:end], ends[first:end])], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return in_batches(encoded, work, f"{schema}, decoded binary")


def runs_of_tokens(ids: pa.ListArray, size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive rows with about ``size`` tokens together."""
    upto, first = ids.offsets.to_numpy(), 0
    while first < len(ids):
        end = max(int(np.searchsorted(upto, upto[first] + size, "right")) - 1, first + 1)
        yield first, min(end, len(ids))
        first = end


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; counts and digests show that nothing was lost."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
