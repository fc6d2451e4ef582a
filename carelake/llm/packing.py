"""Token sequences of one size, filled with documents as they come.

Each document goes to the window, among those still partly filled, that keeps the fill levels most even: the sum of the
squared numbers of windows at each level grows least. An array holds these numbers, so a document is placed in the same time
however many windows are open, and few stay open.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import gather
from carelake.llm.tasks import worker_table
from carelake.llm.words import chunks, texts_of, words_of
from carelake.session import ship_package

Piece = tuple[int, int, np.ndarray]  # a document's number, how many of its ids come before, its ids here


LETTERS, STOPS = np.zeros((2, 256), bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
STOPS[list(b".,;:!?")] = True


class WordTokens:
    """Token ids of texts by a vocabulary that ignores white space and case and takes runs of letters for words.

    So every word has ids of its own, also without the stops that follow it. It is encoded once and kept, plain words by the
    merges alone. More than ``keep`` words are not kept from one run of texts to the next.
    """

    def __init__(self, vocabulary: bytes, keep: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.encoder, self.keep = Tokenizer.from_buffer(vocabulary), keep
        self.merges = self.encoder.model
        self.forget()

    def forget(self) -> None:
        self.places, self.ids, self.starts = {}, array("i"), array("q", [0])

    def learn(self, word: bytes) -> int:
        """Encode a word and return its place."""
        if word.isalpha():  # ASCII letters only, as these are bytes
            self.ids.extend(token.id for token in self.merges.tokenize(word.lower().decode()))
        else:
            self.ids.extend(self.encoder.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        self.starts.append(len(self.ids))
        return len(self.starts) - 2

    def encode(self, column: pa.Array, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first one's place, all ids, and the bounds of each text's own, which end with ``last``."""
        for first, _, texts in chunks(texts_of(column)):
            if len(self.places) > self.keep:
                self.forget()
            words = words_of(texts, lower=False, cut=(LETTERS, STOPS))
            which, hashes = pd.factorize(words.hashes)
            at = np.zeros(len(hashes), np.int64)
            at[which[::-1]] = np.arange(len(which))[::-1]  # where each word stands first
            data, places = texts.data.tobytes(), self.places
            for word, start, end in zip(hashes.tolist(), words.starts[at].tolist(), words.ends[at].tolist(), strict=True):
                if word not in places:
                    places[word] = self.learn(data[start:end])
            word = np.fromiter(map(places.__getitem__, hashes.tolist()), np.int64, len(hashes))[which]
            starts = np.array(self.starts)
            lengths = starts[word + 1] - starts[word]
            upto = np.concatenate(([0], np.cumsum(lengths)))[words.bounds]
            ids = gather(np.array(self.ids, np.int32), starts[word], lengths)
            bounds = upto + np.arange(len(upto))
            out = np.full(bounds[-1], last, np.int32)
            inside = np.ones(len(out), bool)
            inside[bounds[1:] - 1] = False
            out[inside] = ids
            yield first, out, bounds


class Windows:
    """Windows of ``size`` ids that fill up; :meth:`add` and :meth:`close` return those that are done."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # open windows at each fill level; none at 0 and at the full size
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level to which so many ids are best added; 0 is a new window. Of equal ones the fullest."""
        before, after = self.count[:self.size - length + 1], self.count[length:]
        change = 2 * after - 2 * before + 2  # a window leaves one level and joins another
        change[-1] -= 2 * after[-1] + 1  # or is full and counts no more
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, document: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document. Of one longer than a window, only what full windows leave is placed by level."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(document, start, ids[start:start + self.size])]
        rest = ids[whole:]
        if not len(rest):
            return
        level = self.level_for(len(rest))
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append((document, whole, rest.copy()))
        if level + len(rest) == self.size:
            yield window
        else:
            self.open.setdefault(level + len(rest), []).append(window)
            self.count[level + len(rest)] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Pour the windows still open together, cut where one is full.

        What is left fills windows whose sizes are powers of two, largest first, so nothing is padded.
        """
        pieces = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(ids) for _, _, ids in pieces)
        window, room = [], 0
        for document, start, ids in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << left.bit_length() - 1
                part, ids = ids[:room], ids[room:]
                window.append((document, start, part))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield window
                    window = []
        self.__init__(self.size)


def pack(docs: DataFrame, vocabulary_path: str, size: int = 4096, last: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fill sequences of at most ``size`` tokens with whole documents, each followed by the id ``last``.

    Returns one row for each piece of a document: key, start (its document's ids before it), length, ids (array of int),
    ids_crc32 (checksum of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (where in the sequence).
    All sequences are full, or hold a power of two of ids, which needs no padding either. A document is cut only if it is
    longer than a sequence or among the last of its partition.

    Every partition is packed on its own, in one pass and without a shuffle. Memory holds the windows still open. Null
    and empty texts have one id, ``last``. Repeated rows are packed each. Null keys are kept, and an empty table gives no rows.
    Other columns are not read. Where rows come from a shuffle, whose order may change when a lost task is repeated, store them first.
    The vocabulary file is read by the driver and broadcast.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text))
    kind = rows.dtypes[0][1]
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, windows = worker_table(WordTokens, vocabulary.value), Windows(size)
        sequence = TaskContext.get().partitionId() << 32
        keys: dict[int, tuple[object, int]] = {}  # documents of open windows: key, number of ids
        number, done = 0, []

        def table() -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in range(8)]
            for window in done:
                offset = 0
                for document, start, ids in window:
                    own, total = keys[document]
                    for column, value in zip(columns, (own, start, len(ids), ids, zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            bounds = np.concatenate(([0], np.cumsum(columns[2]))).astype(np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *columns[3]]))
            arrays = [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:3]), pa.ListArray.from_arrays(pa.array(bounds), flat),
                      *(pa.array(c, pa.int64()) for c in columns[4:])]
            return pa.RecordBatch.from_arrays(arrays, [key, "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for first, ids, bounds in tokens.encode(batch.column(1), last):
                for i, own in enumerate(batch.column(0)[first:first + len(bounds) - 1].to_pylist()):
                    document = ids[bounds[i]:bounds[i + 1]]
                    keys[number] = own, len(document)
                    done.extend(windows.add(number, document))
                    number += 1
                if done:
                    yield table()
                    done.clear()
                    still = {piece[0] for level in windows.open.values() for window in level for piece in window}
                    keys = {document: keys[document] for document in still}
        done.extend(windows.close())
        if done:
            yield table()

    return rows.mapInArrow(run, f"`{key}` {kind}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: where each piece lies, and its checksum."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
