"""Removal of long byte strings that occur more than once in a corpus.

Anchors bring equal strings together: of every window of a passage's length the
smallest hash of its ``ANCHOR_BYTES``-byte strings is chosen, so two equal
passages choose the same anchor at the same place. Only anchors that occur twice
are followed. Around each, a segment is cut that holds every passage with this
anchor, and the segments of one anchor form an aligned collection.

The collection is sorted column by column: each round takes one symbol of every
segment, inserts it by a stable sort, and updates the order (the positional
Burrows-Wheeler transform) and the common prefixes of neighbours. Columns are
read in turn from an external file, so memory holds one column and the order.
Neighbours that agree for a passage's length show a repeat.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, shuffle_partitions, stored
from ledgerlens.llm.text_hashes import _BYTE_CODES, HASHED_BYTES, chunks, mix, powers, text_bytes

PASSAGE_BYTES = 400
ANCHOR_BYTES = 100
COLLECTION_SEGMENTS = 40_000
_PLACE_BITS = 32
_NO_TEXT = 0xFF


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[: len(values)] = values
    grid = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def find_anchors(data: np.ndarray, offsets: np.ndarray, passage: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places in ``data`` of the anchors of every passage that lies within one text."""
    count = len(data) - anchor + 1
    if len(data) < passage:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up, out=sums[1:])
    hashes = mix((sums[anchor:] - sums[:count]) * down[:count])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (hashes & ~low) | (low - np.arange(count, dtype=np.uint64))
    least = sliding_minimum(ranked, passage - anchor + 1)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    starts, stops = offsets[:-1], offsets[1:] - passage + 1
    long = stops > starts
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, stops[long], -1)
    least = least[np.cumsum(inside[: len(least)]) > 0]
    if not len(least):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    places = np.unique((low - (least & low)).astype(np.int64))
    return hashes[places], places


def thin_periodic(hashes: np.ndarray, places: np.ndarray, passage: int, anchor: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which anchors of one text to follow, and spans that repeat within themselves.

    Equal anchors at an equal distance of at most their own length show a
    periodic stretch. Every passage inside a long one also starts one period
    away, so the stretch is a repeat as a whole, and only the anchors near its
    ends can meet other texts in ways of their own.
    """
    follow = np.ones(len(places), dtype=bool)
    if len(places) < 3:
        return follow, []
    step = np.diff(places)
    same = (hashes[1:] == hashes[:-1]) & (step <= anchor)
    joined = same[1:] & same[:-1] & (step[1:] == step[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], joined.astype(np.int8), [0]])))
    spans = []
    for first, last in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist()):
        start, stop = int(places[first]), int(places[last])
        if stop - start > 4 * passage:
            spans.append((start, stop + anchor))
            inner = places[first : last + 1]
            follow[first : last + 1] = (inner < start + 2 * passage) | (inner > stop - 2 * passage)
    return follow, spans


def repeated_columns(groups: np.ndarray, columns: Iterator[np.ndarray], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end column of what each segment shares with others of its group for a passage's length.

    ``groups`` is sorted. ``columns`` yields one symbol per segment each round.
    A segment that shares nothing gets (0, 0).
    """
    count = len(groups)
    order = np.arange(count)
    group = groups.astype(np.int64) << 8
    opens = np.concatenate([[True], groups[1:] != groups[:-1]])
    common = np.zeros(count + 1, dtype=np.int32)
    first, end = np.zeros(count, dtype=np.int32), np.zeros(count, dtype=np.int32)
    for column, symbols in enumerate(columns, 1):
        symbols = symbols[order]
        keys = group | symbols
        rank = np.argsort(keys, kind="stable")
        if (rank[1:] != rank[:-1] + 1).any():
            same = np.concatenate([[False], keys[rank[1:]] == keys[rank[:-1]]])
            spans = np.empty(2 * count, dtype=np.int64)
            spans[0::2] = np.concatenate([[0], rank[:-1]]) + 1
            spans[1::2] = rank + 1
            at = np.flatnonzero(same)
            new = np.zeros(count + 1, dtype=np.int32)
            if len(at):
                pairs = np.stack([spans[2 * at], spans[2 * at + 1]], axis=1).ravel()
                new[at] = np.minimum.reduceat(common, pairs)[0::2] + 1
            common, order, symbols = new, order[rank], symbols[rank]
        else:
            same = np.concatenate([[False], keys[1:] == keys[:-1]])
            common[:count] = np.where(same, common[:count] + 1, 0)
        common[:count][symbols == _NO_TEXT] = 0
        common[:count][opens] = 0
        if column >= passage:
            found = common[:count] >= passage
            found[:-1] |= found[1:]
            rows = order[found]
            first[rows] = np.where(end[rows] == 0, column - passage, first[rows])
            end[rows] = column
    return first, end


def _sort_collection(batches: Iterator[pa.RecordBatch], passage: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Spans that repeat, from the segments of one partition: all segments of an anchor are in it."""
    width = 2 * passage - anchor
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    held = pa.Table.from_batches(parts)
    held = held.take(pa.array(np.argsort(held["anchor"].to_numpy(), kind="stable")))
    keys = held["anchor"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    start = 0
    while start < len(edges) - 1:
        stop = max(start + 1, int(np.searchsorted(edges, edges[start] + COLLECTION_SEGMENTS, side="right")) - 1)
        table = held.slice(edges[start], edges[stop] - edges[start])
        groups = np.repeat(np.arange(stop - start), np.diff(edges[start : stop + 1]))
        with tempfile.TemporaryFile() as file:
            grid = np.memmap(file, dtype=np.uint8, mode="w+", shape=(width, len(table)))
            row = 0
            for part in table["segment"].chunks:
                for block in range(0, len(part), 4096):
                    cut = part.slice(block, 4096)
                    joined = b"".join(cut.to_pylist())
                    grid[:, row : row + len(cut)] = np.frombuffer(joined, dtype=np.uint8).reshape(len(cut), width).T
                    row += len(cut)
            first, end = repeated_columns(groups, (np.array(grid[i]) for i in range(width)), passage)
            del grid
        found = np.flatnonzero(end)
        place = table["place"].to_numpy()[found] - (passage - anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["text_key"].to_numpy()[found]), pa.array(place + first[found]), pa.array(place + end[found])], ["text_key", "start", "stop"]
        )
        start = stop


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(place, text_key, text) per row: its id and a hash of its text name a row, null being the least id."""
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(place.alias("place"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE_BYTES,
                   anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Repeated byte spans of every distinct text that has some: text_key and spans (start, stop), merged and in order.

    A text of passage length or more that stands in several rows is one whole
    span; one of its rows stands for it in the search for shorter repeats.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", HASHED_BYTES):
            data, offsets = text_bytes(part["text"])
            hashes, places = find_anchors(data, offsets, passage, anchor)
            bounds, rows = np.searchsorted(places, offsets), []
            for i in range(len(part)):
                own = slice(bounds[i], bounds[i + 1])
                at = places[own] - offsets[i]
                follow, whole = thin_periodic(hashes[own], at, passage, anchor)
                rows.append((int(offsets[i + 1] - offsets[i]), hashes[own][follow].view(np.int64), at[follow],
                             [{"start": a, "stop": b} for a, b in whole]))
            yield pa.RecordBatch.from_arrays([
                part["place"], part["text_key"], pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.list_(pa.int64())), pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                pa.array([r[3] for r in rows], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ], ["place", "text_key", "n_bytes", "anchors", "places", "whole"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, behind = passage - anchor, passage
        for part in chunks(batches, "text", HASHED_BYTES):
            columns: tuple[list, ...] = ([], [], [], [])
            for text, key, found in zip(part["text"].to_pylist(), part["text_key"].to_pylist(), part["found"].to_pylist()):
                padded = bytes([_NO_TEXT]) * before + text.encode() + bytes([_NO_TEXT]) * behind
                for one in found:
                    at = one["at"]
                    for column, value in zip(columns, (one["anchor"], key, at, padded[at : at + before + behind])):
                        column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "text_key", "place", "segment"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sort_collection(batches, passage, anchor)

    texts = keyed_texts(docs, id_col, text_col).where(F.octet_length("text") >= passage)
    rows = stored(texts.mapInArrow(anchors, "place bigint, text_key bigint, n_bytes bigint, anchors array<bigint>, "
                                            "places array<bigint>, whole array<struct<start: bigint, stop: bigint>>"), "anchors")
    holders = stored(rows.groupBy("text_key").agg(F.min("place").alias("place"), F.count("*").alias("n"), F.min("n_bytes").alias("n_bytes")), "text-holders")
    copied = holders.where("n > 1").select("text_key", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop"))
    own = join_measured(rows, holders.select("text_key", "place"), ["text_key", "place"], "left_semi", 16)
    found = own.select("place", "text_key", F.explode(F.arrays_zip("anchors", "places")).alias("x"))
    found = found.select("place", "text_key", F.col("x.anchors").alias("anchor"), F.col("x.places").alias("at"))
    often = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    follow = stored(join_measured(found, often, "anchor", "left_semi", 8).groupBy("place", "text_key").agg(
        F.collect_list(F.struct("anchor", "at")).alias("found")), "followed-anchors")
    wanted = join_measured(texts, follow, ["place", "text_key"], "inner", 24 + 16 * F.size("found"))
    cut = wanted.mapInArrow(segments, "anchor bigint, text_key bigint, place bigint, segment binary")
    repeats = cut.repartition(shuffle_partitions(docs), "anchor").mapInArrow(sort, "text_key bigint, start bigint, stop bigint")
    periodic = rows.select("text_key", F.explode("whole").alias("w")).select("text_key", "w.start", "w.stop")
    spans = repeats.union(periodic).union(copied)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [[{"start": a, "stop": b} for a, b in merge_spans([(s["start"], s["stop"]) for s in row])] for row in batch["spans"].to_pylist()]
            yield batch.set_column(1, "spans", pa.array(merged, batch["spans"].type))

    together = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return stored(together.mapInArrow(merge, together.schema), "repeated-spans")


def _apply_spans(raw: bytes, spans: list[dict] | None) -> bytes:
    """The bytes outside the spans."""
    parts, start = [], 0
    for span in spans or ():
        parts.append(raw[start : span["start"]])
        start = span["stop"]
    return b"".join([*parts, raw[start:]])


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is removed from each row's text: id, n_bytes, n_removed, n_spans, kept_sha256 and spans.

    Every byte goes that is covered by a ``PASSAGE_BYTES``-byte string which also
    starts elsewhere, in the same text or another. Texts are UTF-8; matches never
    cross texts; a null text is empty. Every input row gives a row, and rows that
    repeat a text of that length lose all of it. Other columns are not read.
    """
    spans = repeated_spans(docs, id_col, text_col)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", HASHED_BYTES):
            rows = []
            for text, own in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                raw = text.encode()
                left = _apply_spans(raw, own)
                rows.append((len(raw), len(raw) - len(left), len(own or ()), hashlib.sha256(left).hexdigest()))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            digests = pa.array([r[3] for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([part["id"], *counts, digests, part["spans"]], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = join_measured(texts.withColumn("text_key", F.xxhash64("text")), spans, "text_key", "left", 32 + 16 * F.size("spans"))
    found = joined.select("id", "text", "spans").mapInArrow(
        report, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start: bigint, stop: bigint>>"
    )
    return found.withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE_BYTES,
                   anchor: int = ANCHOR_BYTES) -> DataFrame:
    """All rows and columns, with every string of ``passage`` bytes that stands in more than one place taken out of the texts.

    Where a removed span cuts a character of several bytes, the rest of that
    character goes too.
    """
    spans = repeated_spans(docs, id_col, text_col, passage, anchor).withColumnsRenamed({"text_key": "_text_key", "spans": "_spans"})
    same = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col("_text_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text_col, HASHED_BYTES):
            texts = [_apply_spans(t.encode(), s).decode(errors="ignore") if s else t
                     for t, s in zip(part[text_col].to_pylist(), part["_spans"].to_pylist())]
            kept = part.drop_columns(["_spans"])
            yield kept.set_column(kept.schema.get_field_index(text_col), text_col, pa.array(texts, kept[text_col].type))

    joined = join_measured(docs, spans, same, "left", 32 + 16 * F.size("_spans")).select(*docs.columns, "_spans")
    return joined.mapInArrow(cut, docs.schema)
