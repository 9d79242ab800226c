"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are
dealt at random into groups of bounded size; each group is packed by best-fit
decreasing. A group leaves at most a few sequences less than full, so the groups
together need hardly more sequences than one packing of all pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_hashes import chunks

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 25_000
REMEMBERED_WORDS = 500_000
LINE_WORDS = 500
MARK = "~"
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_OTHERS = "".join(c for c in map(chr, range(33, 127)) if not c.isalpha())
_LETTERS_ONLY = re.compile(f"[{LETTERS}]+")
_LETTERS_FIRST = re.compile(f"([{LETTERS}]+)([{re.escape(_OTHERS)}].*)", re.DOTALL)


class OpenSequences:
    """Open sequences by room left, under a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the least room that holds ``length``, or None."""
        filled, node = self.filled, length + self.leaves
        while not filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            filled[node] = 0
            while node > 1 and not filled[node ^ 1]:
                node >>= 1
                filled[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the sequence it goes to and its offset there; longest first, each to the tightest fit."""
    sequences, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened, count = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if (found := opened.take(length)) is None:
            found, count = (capacity, count), count + 1
        room, sequence = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            opened.add(room - length, sequence)
    return sequences, offsets


class WordTokens:
    """Token ids of texts, word by word: the tokenizer never joins what white space parts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        letters = {c: "".join(self.pieces(c)) for c in LETTERS}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.parts_letters = (self.pieces(LETTERS) == ["".join(letters.values())]
                              and all(self.pieces(f"a{c}a")[0] == letters["a"] for c in _OTHERS)
                              and not any(token.single_word or token.content.startswith(tuple(LETTERS)) for token in added))
        self.letters = str.maketrans(letters)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer's model gets, as it gets them."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def learn(self, words: list[str]) -> None:
        """Encode new words; where the tokenizer parts letters from what follows them, each part only once."""
        if not self.parts_letters:
            return self.learn_whole(words)
        cut = {word: found.groups() for word in words if (found := _LETTERS_FIRST.fullmatch(word))}
        new = set(chain(words, chain.from_iterable(cut.values()))).difference(cut).difference(self.known)
        plain, tokenize = set(filter(_LETTERS_ONLY.fullmatch, new)), self.tokenizer.model.tokenize
        for word in plain:
            self.known[word] = array("I", [token.id for token in tokenize(word.translate(self.letters))]).tobytes()
        self.learn_whole(list(new.difference(plain)))
        for word, (start, rest) in cut.items():
            self.known[word] = self.known[start] + self.known[rest]

    def learn_whole(self, words: list[str]) -> None:
        """Encode words by the whole tokenizer, many in one text with a mark between them that is a token of its own."""
        plain = [w for w in words if MARK not in w] if self.mark is not None else []
        for start in range(0, len(plain), LINE_WORDS):
            part = plain[start : start + LINE_WORDS]
            ids = np.array(self.tokenizer.encode(f" {MARK} ".join(part), add_special_tokens=False).ids, dtype="<u4")
            data, edges = ids.tobytes(), [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            for word, before, after in zip(part, edges, edges[1:], strict=False):
                self.known[word] = data[4 * before + 4 : 4 * after]
        for word in words if self.mark is None else set(words).difference(plain):
            self.known[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        own = set().union(*cut)
        words = list(own.difference(self.known))
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            # Frequent words are met early, so the half learned first stays.
            first = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
            self.known = first | {word: self.known[word] for word in own.intersection(self.known)}
        self.learn(words)
        return [b"".join(map(self.known.__getitem__, own)) for own in cut]


_loaded: dict[str, WordTokens] = {}


def _tokens(name: str) -> WordTokens:
    """The worker's tokenizer from a file that Spark has shipped; loaded once."""
    if name not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[name] = WordTokens(SparkFiles.get(name))
    return _loaded[name]


def cut_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32. Every document ends with ``END_ID``."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, end = os.path.basename(tokenizer_path), np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            rows, ids = ([], [], [], [], []), part["id"].to_pylist()
            for doc, tokens in zip(ids, _tokens(name).encode_many(part["text"].fill_null("").to_pylist())):
                tokens += end
                for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                    own = tokens[4 * start : 4 * (start + capacity)]
                    for column, value in zip(rows, (doc, piece, start, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            types = (part["id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, types)], ["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` is a tokenizer file that the driver can read; it is
    shipped to the executors. Returns one row per piece: id, piece, start (the
    document's tokens before it), length, ids_crc32, sequence_id and offset. A
    null or empty text is one piece that holds the end token. Only documents
    longer than a sequence are cut. Repeated rows are packed each.
    """
    pieces = stored(
        cut_pieces(docs, tokenizer_path, id_col, text_col, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(table: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(table["length"].to_numpy(), capacity)
        first = table["group"][0].as_py() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequences + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema if f.name != "group")
    packed = dealt.groupBy("group").applyInArrow(pack, f"{columns}, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)
