"""Byte-level BPE by replaying merges over all distinct chunks of a block of texts at once.

A text is cut into chunks of white space and what follows it; no token crosses
from one chunk to the next. Each distinct chunk of a block is encoded once: an
inverted index from merge rank to positions applies the merges in rank order,
and each merge touches only its two neighbours. Chunks encoded earlier by the
same worker are remembered up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import bound_batches
from ledgerlens.llm.text_hashes import chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_CHUNKS = 200_000
REMEMBERED_WORDS = 400_000
BLOCK_CHUNKS = 20_000

# The characters that the split pattern treats as white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class MergeReplay:
    """Encodes and decodes with a rank file: one line per token, its bytes in base64 and its rank."""

    def __init__(self, lines: list[bytes]):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        self.pairs: dict[int, int] = {}
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def rank(self, pair: int) -> int:
        """The token that two neighbours merge into, or -1; ``pair`` is left << 20 | right."""
        found = self.pairs.get(pair)
        if found is None:
            found = self.pairs[pair] = self.ranks.get(self.tokens[pair >> 20] + self.tokens[pair & 0xFFFFF], -1)
        return found

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word, by merging over all words in rank order.

        Where a merge makes a pair of lower rank than its own, that pair is next
        in its word, before the word's other pairs of the running rank.
        """
        symbols, after, before, heads = [], [], [], []
        index: dict[int, list[int]] = {}
        known, rank_of = self.pairs.get, self.rank
        for word in words:
            start = len(symbols)
            heads.append(start)
            symbols += map(self.single.__getitem__, word)
            stop = len(symbols)
            after += range(start + 1, stop)
            after.append(-1)
            before.append(-1)
            before += range(start, stop - 1)
            left = symbols[start]
            for i in range(start, stop - 1):
                pair, left = left << 20 | symbols[i + 1], symbols[i + 1]
                if (rank := known(pair)) is None:
                    rank = rank_of(pair)
                if rank >= 0:
                    if rank in index:
                        index[rank].append(i)
                    else:
                        index[rank] = [i]
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            running = heapq.heappop(waiting)
            places = index.pop(running)
            places.sort()
            urgent: list[tuple[int, int]] = []
            for i in places:
                merged = running
                while True:
                    right = after[i]
                    if right >= 0 and symbols[i] >= 0 and known(symbols[i] << 20 | symbols[right]) == merged:
                        symbols[i], symbols[right] = merged, -1
                        follower = after[i] = after[right]
                        leader = before[i]
                        if follower >= 0:
                            before[follower] = i
                            if (rank := known(pair := merged << 20 | symbols[follower])) is None:
                                rank = rank_of(pair)
                            if rank >= running:
                                if rank in index:
                                    index[rank].append(i)
                                else:
                                    index[rank] = [i]
                                    heapq.heappush(waiting, rank)
                            elif rank >= 0:
                                heapq.heappush(urgent, (rank, i))
                        if leader >= 0:
                            if (rank := known(pair := symbols[leader] << 20 | merged)) is None:
                                rank = rank_of(pair)
                            if rank >= running:
                                if rank in index:
                                    index[rank].append(leader)
                                else:
                                    index[rank] = [leader]
                                    heapq.heappush(waiting, rank)
                            elif rank >= 0:
                                heapq.heappush(urgent, (rank, leader))
                    if not urgent:
                        break
                    merged, i = heapq.heappop(urgent)
        result = []
        for i in heads:
            ids = []
            while i >= 0:
                ids.append(symbols[i])
                i = after[i]
            result.append(ids)
        return result

    def learn(self, new: list[str]) -> None:
        """Encode chunks that aren't known yet."""
        for start in range(0, len(new), BLOCK_CHUNKS):
            block = new[start : start + BLOCK_CHUNKS]
            words = [[w.encode() for w in self.split.findall(chunk)] for chunk in block]
            distinct = {w for chunk in words for w in chunk}
            fresh = list(distinct.difference(self.words))
            if len(self.words) + len(fresh) > REMEMBERED_WORDS:
                self.words = {word: self.words[word] for word in distinct.intersection(self.words)}
            self.words.update(zip(fresh, (array("I", ids).tobytes() for ids in self.replay(fresh))))
            for chunk, own in zip(block, words):
                self.known[chunk] = b"".join(map(self.words.__getitem__, own))

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        cut = [_CHUNK.findall(text) for text in texts]
        own = set().union(*cut)
        new = own.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            self.known = {chunk: self.known[chunk] for chunk in own.difference(new)}
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, own)) for own in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a text's ids stand for."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


_loaded: dict[str, MergeReplay] = {}


def _codec(name: str) -> MergeReplay:
    """The worker's codec for a rank file that Spark has shipped; loaded once."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as file:
            _loaded[name] = MergeReplay(file.read().splitlines())
    return _loaded[name]


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, and digests of the ids and of the bytes decoded from them.

    ``ranks_path`` is a rank file that the driver can read; it is shipped to the
    executors. Returns one row per input row: id, n_tokens, ids_sha256 (of the
    ids as little-endian unsigned 32-bit integers), decoded_sha256, and ids
    (null unless ``with_ids``). A null or empty text has no tokens.
    """
    bound_batches(docs)
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for part in chunks(batches, "text"):
            ids = codec.encode_many(part["text"].fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([
                part["id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids], pa.string()),
                pa.array([list(array("I", x)) if with_ids else None for x in ids], pa.list_(pa.int32())),
            ], ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids array<int>"
    )
    return found.withColumnRenamed("id", id_col)
