"""Near copies by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint has 64 bits, each set if it is set in over half of the
hashes of the text's word shingles, so texts that share most shingles differ in
few bits. To find all pairs within a radius, the distinct fingerprints are
dealt into tiles by their population counts: one count for each of several
equal slices of the bits. Two fingerprints differ in at least as many bits as
their counts differ, added up over the slices, so only tiles whose counts lie within the
radius have to meet. A fingerprint goes to every tile at most half the radius
from its own, where it meets all that can be near. There, rows are compared by
exclusive-or and bit counts, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import bound_batches, join_measured, shuffle_partitions, stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Rows of a tile that meet in one task; larger tiles are cut into blocks that meet in pairs.
BLOCK_ROWS = 4096
# About so many unrelated fingerprints may meet in a tile; more slices make smaller tiles.
TILE_ROWS = 4000
# Pairs that are compared at once, and hashes whose bits are counted at once.
COMPARED_PAIRS = 1 << 20
COUNTED_HASHES = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's three-word shingles.

    A to Z are lower-cased, words are runs of characters other than space and the
    controls 9 to 13, and repeated shingles count each time. Fewer than three
    words are one shingle; a text without words, or null, has fingerprint 0.
    """
    # On bytes, Python's lower() and split() know only ASCII letters and white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, stops = np.concatenate(([0], ends[:-1])), ends[width - 1:] - 1
    digest, spans = xxhash.xxh64_intdigest, zip(starts.tolist(), stops.tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), ">u8", len(stops))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED_HASHES):
        ones += np.unpackbits(hashes[i:i + COUNTED_HASHES].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def joining_links(codes: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of codes that join the same groups as all pairs within ``radius`` bits, one fewer than each group has codes."""
    step = max(1, COMPARED_PAIRS // len(codes))

    def near(some: np.ndarray, others: np.ndarray) -> Iterator[np.ndarray]:
        return (np.bitwise_count(some[i:i + step, None] ^ others) <= radius for i in range(0, len(some), step))

    rest = codes[np.concatenate([m.sum(axis=1) > 1 for m in near(codes, codes)])]
    found = []
    while len(rest):
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            hit = np.logical_or.reduce([m.any(axis=0) for m in near(reached, rest)])
            reached, rest = rest[hit], rest[~hit]
            found.append((np.full(len(reached), first), reached))
    return found


def slices_for(n_codes: int) -> int:
    """Into how many slices to cut the bits so that few unrelated fingerprints share a tile; the groups found are the same."""
    for slices in (4, 8):
        # The chance that two random codes have the same counts, times the tiles that each code goes to.
        if n_codes * (comb(128 // slices, 64 // slices) / 2 ** (128 // slices)) ** slices * (2 * slices + 1) <= TILE_ROWS:
            return slices
    return 16


def code_links(codes: DataFrame, radius: int = RADIUS, slices: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that join all codes of the stored column ``code`` (distinct longs) within ``radius`` bits of each other."""
    slices = slices or slices_for(codes.count())
    width, reach = 64 // slices, -(-radius // 2)
    units = [(width + 1 + 2 * reach) ** i for i in range(slices)]
    counts = [F.bit_count(F.shiftrightunsigned("code", i * width).bitwiseAND((1 << width) - 1)) for i in range(slices)]
    around = {0}
    for _ in range(reach):
        around |= {a + sign * unit for a in around for unit in units for sign in (1, -1)}
    home = sum(((c + reach).cast("long") * unit for c, unit in zip(counts, units)), F.lit(0))
    tiled = codes.select("code", home.alias("home")).select(
        "code", F.explode(F.array(*[F.col("home") + a for a in sorted(around)])).alias("tile"))
    crowded = tiled.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    crowded = stored(crowded.select("tile", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "crowded-tiles")
    dealt = join_measured(tiled, crowded, "tile", "left", 12).withColumn("block", F.pmod(F.xxhash64("code"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))
    pairs = F.transform(others, lambda b: F.struct(F.least(b, "block").alias("i"), F.greatest(b, "block").alias("j")))
    one = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    meeting = dealt.select("code", "tile", F.explode(F.coalesce(pairs, one)).alias("pair")).select("tile", "pair.i", "pair.j", "code")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs():
            for batch in batches:
                keys = np.column_stack([batch[c].to_numpy() for c in ("tile", "i", "j")])
                codes = batch["code"].to_numpy().view(np.uint64)
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(codes)]
                yield from ((tuple(keys[a].tolist()), codes[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a)

        for _, run in groupby(runs(), key=lambda r: r[0]):
            met = np.concatenate([codes for _, codes in run])
            if len(met) > 1:
                for a, b in joining_links(met, radius):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keys = ["tile", "i", "j"]
    return meeting.repartition(shuffle_partitions(codes), *keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", radius: int = RADIUS,
                slices: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows link where their fingerprints differ in at most ``radius`` bits; a
    component is named by its smallest id, null if none of its rows has one. Texts without
    words share fingerprint 0 and link like others. Other columns are ignored; an empty table stays empty.
    """
    bound_batches(docs)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py()) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes.view(np.int64))], names=["id", "code"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    marked = stored(texts.mapInArrow(mark, texts.select("id", F.lit(0).cast("long").alias("code")).schema), "fingerprints")
    codes = stored(marked.groupBy("code").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    linked = connected_components(code_links(codes.select("code"), radius, slices, block_rows)).withColumnRenamed("node", "code")
    linked = linked.join(codes, "code")
    names = linked.groupBy("component").agg(F.min("first").alias("name"))
    shared = linked.join(names, "component").select("code", "name").unionByName(
        codes.where("n > 1").join(linked, "code", "left_anti").select("code", F.col("first").alias("name")))
    found = join_measured(marked, stored(shared, "fingerprint-groups").withColumn("shared", F.lit(True)), "code", "left", 16)
    return found.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("shared"), F.col("name")).otherwise(F.col("id")).alias("component_id"))
