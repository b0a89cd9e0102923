"""Order-preserving packing of documents into sequences of a fixed number of tokens.

Documents follow each other in the order in which the table holds them.  The
cuts between sequences are chosen by dynamic programming over document and
sentence ends, so that padding and cut documents cost least in sum; a
monotone queue holds the ends from which a sequence can still begin.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickguard.session import ship_package

#: Cost of a cut inside a document, in tokens of padding.
CUT_IN_DOCUMENT = 16

_CHUNK_TOKENS = 1 << 18
_TEXTS_AT_ONCE = 1024
_REMEMBERED_PIECES = 800_000


def best_cuts(ends: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Positions in ``ends`` at which sequences end, with the least padding and cut costs.

    ``ends`` are increasing token positions, at most ``size`` apart, the
    last of which is always a cut; ``costs`` is what a cut at each costs.
    """
    total, came_from = [0.0] * (len(ends) + 1), [0] * (len(ends) + 1)
    at = [0, *ends.tolist()]
    queue = deque([0])  # starts in order, each cheaper than all before it
    for i, cost in enumerate(costs.tolist(), 1):
        while at[i] - at[queue[0]] > size:
            queue.popleft()
        j = queue[0]
        came_from[i], total[i] = j, total[j] + size - (at[i] - at[j]) + cost
        while queue and total[queue[-1]] + at[queue[-1]] >= total[i] + at[i]:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(ends)
    while i:
        cuts.append(i - 1)
        i = came_from[i]
    return cuts[::-1]


#: How the vocabulary's tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceTokenizer:
    """Token ids of whole texts, with the ids of space-separated pieces remembered.

    The tokenizer splits texts before each single space, so pieces with
    the space before them can be encoded by themselves; texts with two spaces in a row are encoded whole.
    So are texts that hold an added token, such as an end-of-text mark, which has an id of its own.  Added
    tokens are read from the .json file of the same name beside the ranks, if there is one.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.added = {}
        if os.path.exists(description := os.path.splitext(path)[0] + ".json"):
            with open(description, encoding="utf-8") as file:
                self.added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.ends_sentence = np.zeros(max(*ranks.values(), *self.added.values()) + 2, bool)
        self.ends_sentence[[i for t, i in ranks.items() if t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
        self._forget()

    def _forget(self) -> None:
        self.place = _Numbered()
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.place) > _REMEMBERED_PIECES:
            self._forget()
        first, pieces = [], []
        for text in texts:
            if any(token in text for token in self.added):
                first.append(self.encoding.encode(text, allowed_special="all"))
                pieces.append([])
                continue
            one, *rest = [text] if "  " in text else text.split(" ")
            first.append(self.encoding.encode_ordinary(one))
            pieces.append(rest)
        known = len(self.place)
        place = np.fromiter(map(self.place.__getitem__, chain.from_iterable(pieces)), np.int64)
        coded = [self.encoding.encode_ordinary(" " + piece) for piece in islice(self.place, known, None)]
        self.first = np.append(self.first, self.first[-1] + np.cumsum([len(c) for c in coded], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
        length = self.first[place + 1] - self.first[place]
        end = np.cumsum(length)
        ids = self.ids[np.repeat(self.first[place] - end + length, length) + np.arange(length.sum())]
        text_end = np.append(0, end)[np.cumsum([len(rest) for rest in pieces], dtype=np.int64)]
        return [np.append(np.array(one, np.uint32), rest)
                for one, rest in zip(first, np.split(ids, text_end[:-1]), strict=True)]


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> PieceTokenizer:
    """The tokenizer of this worker process, which keeps its pieces from task to task."""
    return PieceTokenizer(path)


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, size: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack all documents: one row per piece of a document in a sequence.

    (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset):
    ``length`` ids from ``start`` on stand at ``offset`` of the sequence.  A
    document is its text's ids, then ``end_id``, so null and empty texts
    take one token.  Each partition of the input is packed by itself, in its
    own order and without a shuffle.  ``tokenizer_path``, a file of
    byte-pair ranks, defaults to byte_bpe_50k.tiktoken in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(path)
        packer = _Packer(tokenizer.ends_sentence, size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = [t or "" for t in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(texts), strict=True):
                    packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                if packer.waiting >= _CHUNK_TOKENS:
                    yield packer.flush(last=False)
        yield packer.flush(last=True)

    return documents.select("doc_id", "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


class _Packer:
    """Documents of one partition that still wait for their sequences."""

    def __init__(self, ends_sentence: np.ndarray, size: int, first_sequence: int):
        self.ends_sentence, self.size, self.sequence = ends_sentence, size, first_sequence
        self.documents: list[tuple[int | None, np.ndarray, int]] = []  # with the ids already packed
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, ids, 0))
        self.waiting += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pieces of all sequences but the last one, whose documents wait for more unless there are none."""
        rows = {c: [] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
        cuts = self._cuts() if self.documents else []
        if not last:
            cuts = cuts[:-1]
        at = k = 0
        for begin, end in zip([0, *cuts], cuts, strict=False):
            at = begin
            while at < end:
                doc_id, ids, done = self.documents[k]
                n = min(end - at, len(ids) - done)
                piece = ids[done:done + n].astype("<u4").tobytes()
                for column, value in zip(rows, (doc_id, done, n, zlib.crc32(piece), len(ids), self.sequence,
                                                at - begin), strict=True):
                    rows[column].append(value)
                at += n
                self.documents[k] = (doc_id, ids, done + n)
                k += done + n == len(ids)
            self.sequence += 1
        self.documents = self.documents[k:]
        self.waiting -= cuts[-1] if cuts else 0
        return pa.record_batch({c: pa.array(v, pa.int64()) for c, v in rows.items()})

    def _cuts(self) -> list[int]:
        ids = np.concatenate([ids[done:] for _, ids, done in self.documents])
        document_end = np.cumsum([len(ids) - done for _, ids, done in self.documents])
        possible = self.ends_sentence[ids]
        possible[document_end - 1] = True
        ends = np.flatnonzero(possible) + 1
        # A sentence longer than a sequence can be cut wherever a sequence is full.
        gaps = np.diff(ends, prepend=0)
        long = np.flatnonzero(gaps > self.size)
        ends = np.union1d(ends, np.concatenate([np.arange(ends[i] - gaps[i] + self.size, ends[i], self.size)
                                                for i in long] + [ends[:0]]))
        costs = np.where(np.isin(ends, document_end), 0, CUT_IN_DOCUMENT)
        return ends[best_cuts(ends, costs, self.size)].tolist()
