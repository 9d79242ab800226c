"""Similarity join of word-shingle sets with PartEnum signatures.

Two sets link when they share at least three quarters of their union. Then their
symmetric difference is at most a seventh of their sizes' sum. The shingle
domain is cut into ranges, about one to three shingles of a set to a range. Each
difference changes one range at most, so among any k + 1 ranges of a set, in an
order that all sets share, one is the same in every linked set, where k bounds
the difference. Those k + 1 ranges are a set's signatures. Sets of similar size use the same
ranges; a set near the upper end of its size band signs for the next band too.
Ranges made only of very common shingles come last in the order, which keeps
common passages from bringing unlike sets together.

Sets that share a signature are candidates. Small sketches rule out most unlike
pairs without error; every other candidate is verified on the whole sets. First
each set is compared with the smallest set it may link to, then all candidates
that are still in different groups. So a large group of near copies costs few
comparisons of whole sets, while no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import join_measured, shuffle_partitions, stored
from ledgerlens.llm.text_hashes import HASHED_BYTES, chunks, mix, shingle_sets

COMMON_SHARE = 500
COUNT_BUCKETS = 1 << 20
FEW_SETS = 24
LOWEST = 8
LONG_SET = 4096
_SALT = np.uint64(0x5851F42D4C957F2D)
_NO_SIGNATURE = 2**63 - 1
_PAIR = np.dtype([("signature", "<u8"), ("set", "<i8")])


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    return np.array([int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s)))[0]) for s in sets], dtype=np.uint64).view(np.int64)


def sketch(items: np.ndarray) -> bytes:
    """Parity bits of how many shingles fall in each of about four to eight buckets per shingle.

    Every shingle that only one of two sets has flips one bit at most, so the
    bits that differ never outnumber the sets' symmetric difference. Sets of
    ``LONG_SET`` shingles or more get a quarter of the buckets, to stay small.
    """
    buckets = max(8, (4 if len(items) < LONG_SET else 1) << len(items).bit_length())
    counts = np.bincount((items & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def band_signatures(items: np.ndarray, common: np.ndarray, band: int) -> np.ndarray:
    """Signatures of a sorted set in the band of sizes from ``2**band`` to below ``2**(band + 1)``."""
    size, top = len(items), 2 ** (band + 1) - 1
    partner = min(4 * size // 3, top)
    needed = (size + partner) // 7 + 1
    ranges = max(needed, -(-(top + 1) * 10 // 28))
    place = ((items >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    found = mix(np.add.reduceat(mix(items), starts) + np.uint64(band + 1))
    rare = np.logical_or.reduceat(~common, starts)
    top_bit = np.uint64(1 << 63)
    order = np.where(rare, found & ~top_bit, found | top_bit)
    if len(order) > needed:
        return np.partition(order, needed - 1)[:needed]
    if len(order) == needed:
        return order
    alone = mix(items ^ _SALT) + np.uint64(band)
    alone = np.where(common, alone | top_bit, alone & ~top_bit)
    prefix = size - -(-3 * size // 4) + 1
    return np.concatenate([order, np.partition(alone, prefix - 1)[:prefix] if prefix < size else alone])


def signatures(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All signatures of a sorted set; ``common`` marks its very common shingles."""
    band = len(items).bit_length() - 1
    own = band_signatures(items, common, band)
    if 4 * len(items) >= 3 * 2 ** (band + 1):
        return np.concatenate([own, band_signatures(items, common, band + 1)])
    return own


def _crowded_buckets(texts: DataFrame, least: int) -> np.ndarray:
    """Which of ``COUNT_BUCKETS`` hash buckets of shingles are met ``least`` times or more, over all texts.

    A task adds up all its texts in one array, whatever their number.
    """
    slices = 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
        for part in chunks(batches, "text", HASHED_BYTES):
            items = np.concatenate([*shingle_sets(part["text"]), np.zeros(0, np.uint64)])
            counts += np.bincount((items % np.uint64(COUNT_BUCKETS)).astype(np.int64), minlength=COUNT_BUCKETS)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, slices)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, dtype=np.int64)
        for at, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts >= least) + at * len(counts))], ["bucket"])

    counted = texts.select("text").mapInArrow(run, "slice int, counts binary").repartition("slice")
    crowded = np.zeros(COUNT_BUCKETS, dtype=bool)
    crowded[counted.mapInArrow(add, "bucket bigint").toArrow()["bucket"].to_numpy()] = True
    return crowded


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles in at least one of ``COMMON_SHARE`` texts, and in four, counted over all texts.

    A common shingle makes its hash bucket a crowded one. So buckets are counted
    first, and then only the shingles in crowded buckets. The number of common
    shingles is at most ``COMMON_SHARE`` times the mean size of a set.
    """
    least = max(4, -(-texts.count() // COMMON_SHARE))
    crowded = texts.sparkSession.sparkContext.broadcast(_crowded_buckets(texts, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", HASHED_BYTES):
            items = np.concatenate([*shingle_sets(part["text"]), np.zeros(0, np.uint64)])
            items, counts = np.unique(items[crowded.value[(items % np.uint64(COUNT_BUCKETS)).astype(np.int64)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(counts)], ["item", "n"])

    counts = texts.select("text").mapInArrow(run, "item bigint, n bigint").groupBy("item").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).select("item").toArrow()["item"].to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def _is_common(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(items), dtype=bool)
    return common[np.minimum(np.searchsorted(common, items), len(common) - 1)] == items


def signature_blocks(texts: DataFrame, common: np.ndarray, blocks: int) -> DataFrame:
    """Signatures with their sets' names, packed by block: a signature is always in the same block.

    A task signs each distinct set once, however many copies it meets.
    """
    spread = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in chunks(batches, "text", HASHED_BYTES):
            sets = shingle_sets(part["text"])
            signed, names = [], []
            for name, items in zip(set_keys(sets).tolist(), sets):
                if len(items) and name not in seen:
                    seen.add(name)
                    signed.append(signatures(items, _is_common(items, spread.value)))
                    names.append(name)
            if not signed:
                continue
            pairs = np.empty(sum(map(len, signed)), dtype=_PAIR)
            pairs["signature"] = np.concatenate(signed)
            pairs["set"] = np.repeat(np.array(names, dtype=np.int64), list(map(len, signed)))
            block = (pairs["signature"] % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            pairs, bounds = pairs[order], np.searchsorted(block[order], np.arange(blocks + 1))
            full = np.flatnonzero(bounds[1:] > bounds[:-1])
            packed = [pairs[bounds[b] : bounds[b + 1]].tobytes() for b in full]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary())], ["block", "pairs"])

    return texts.select("text").mapInArrow(run, "block int, pairs binary")


def shared_signatures(blocks: DataFrame, parts: int) -> DataFrame:
    """(signature, set) of every signature that at least two different sets have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for block, pairs in zip(batch["block"].to_pylist(), batch["pairs"].to_pylist()):
                held.setdefault(block, []).append(pairs)
        for block in list(held):
            pairs = np.frombuffer(b"".join(held.pop(block)), dtype=_PAIR)
            pairs = pairs[np.lexsort((pairs["set"], pairs["signature"]))]
            same = pairs["signature"][1:] == pairs["signature"][:-1]
            fresh = np.concatenate([[True], ~same | (pairs["set"][1:] != pairs["set"][:-1])])
            pairs = pairs[fresh]
            same = pairs["signature"][1:] == pairs["signature"][:-1]
            pairs = pairs[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs["signature"].view(np.int64)), pa.array(np.ascontiguousarray(pairs["set"]))], ["signature", "set"]
            )

    return blocks.repartition(parts, "block").mapInArrow(run, "signature bigint, set bigint")


class Members:
    """The sets at some signatures, with what rules out most unlike pairs without error."""

    def __init__(self, table: pa.Table):
        _, first, self.where = np.unique(table["set"].to_numpy(), return_index=True, return_inverse=True)
        own = table.select(["set", "part", "size", "sketch", "lowest"]).take(pa.array(first)).combine_chunks()
        self.lowest = pa.concat_arrays(own["lowest"].chunks).flatten().to_numpy().reshape(-1, LOWEST)
        self.here = np.unique(table["signature"].to_numpy())
        self.names, self.parts, self.sizes = (own[c].to_numpy() for c in ("set", "part", "size"))
        sketches = own["sketch"].to_pylist()
        self.widths = np.array(list(map(len, sketches)))
        self.rows = np.zeros(len(sketches), dtype=np.int64)
        self.bits: dict[int, np.ndarray] = {}
        for width in np.unique(self.widths).tolist():
            same = np.flatnonzero(self.widths == width)
            self.rows[same] = np.arange(len(same))
            self.bits[width] = np.frombuffer(b"".join(sketches[i] for i in same), dtype=np.uint8).reshape(-1, width)

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair is in different groups and its sizes and sketches allow a link."""
        total = self.sizes[a] + self.sizes[b]
        good = (self.parts[a] != self.parts[b]) & (7 * np.minimum(self.sizes[a], self.sizes[b]) >= 3 * total)
        for width, bits in self.bits.items():
            for other in (width, 2 * width):
                if other not in self.bits:
                    continue
                for x, y in ((a, b), (b, a))[: 1 + (other > width)]:
                    pairs = np.flatnonzero(good & (self.widths[x] == width) & (self.widths[y] == other))
                    if not len(pairs):
                        continue
                    for some in np.array_split(pairs, 1 + len(pairs) * other // 16_000_000):
                        wide = self.bits[other][self.rows[y[some]]]
                        folded = wide if other == width else wide[:, :width] ^ wide[:, width:]
                        apart = np.bitwise_count(bits[self.rows[x[some]]] ^ folded).sum(axis=1, dtype=np.int64)
                        good[some] = 7 * apart <= total[some]
        return good

    def first_here(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair's smallest shared signature is in this task, so that no other task need send the pair too.

        It is known if it is among the ``LOWEST`` smallest of both sets. Other pairs are sent by every task that finds them.
        """
        good = np.ones(len(a), dtype=bool)
        for some in np.array_split(np.arange(len(a)), 1 + len(a) // 100_000):
            left, right = self.lowest[a[some]], self.lowest[b[some]]
            shared = np.where((left[:, :, None] == right[:, None, :]).any(axis=2), left, _NO_SIGNATURE).min(axis=1, initial=_NO_SIGNATURE)
            good[some] = (shared == _NO_SIGNATURE) | np.isin(shared, self.here)
        return good

    def crowd_pairs(self, own: np.ndarray, first_only: bool) -> np.ndarray:
        """Pairs, as two 32-bit numbers in one, among many sets at one signature; see ``likely_pairs``."""
        width = self.widths[own].min()
        bits = np.empty((len(own), width), dtype=np.uint8)
        for other in np.unique(self.widths[own]).tolist():
            same = self.widths[own] == other
            bits[same] = np.bitwise_xor.reduce(self.bits[other][self.rows[own[same]]].reshape(-1, other // width, width), axis=1)
        if width >= 8:
            bits = bits.view(np.uint64)
        sizes, parts, found = self.sizes[own], self.parts[own], []
        while len(own) > 1:
            total = sizes[1:] + sizes[0]
            near = (7 * np.bitwise_count(bits[1:] ^ bits[0]).sum(axis=1, dtype=np.int32) <= total) & (parts[1:] != parts[0])
            found.append(own[0] << 32 | own[1:][near])
            if first_only and near.any():
                left = np.flatnonzero(~near) + 1
                own, bits, sizes, parts = own[left], bits[left], sizes[left], parts[left]
            else:
                own, bits, sizes, parts = own[1:], bits[1:], sizes[1:], parts[1:]
        pairs = np.concatenate(found)
        return pairs[self.may_link(pairs >> 32, pairs & 0xFFFFFFFF)]


def likely_pairs(table: pa.Table, first_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Names of the sets that share a signature, are in different groups and may link.

    With ``first_only`` each set is paired with the smallest such set at most,
    and at a signature with many sets it stops looking once it has found one.
    """
    members = Members(table)
    signature = table["signature"].to_numpy()
    order = np.lexsort((members.where, signature))
    signature, who = signature[order], members.where[order]
    edges = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1], [True]]))
    counts = np.diff(edges)
    small = np.repeat(counts <= FEW_SETS, counts)
    found = [np.zeros(0, dtype=np.int64)]
    for lag in range(1, min(FEW_SETS, len(who))):
        at = np.flatnonzero((signature[lag:] == signature[:-lag]) & small[lag:])
        found.append(np.unique(who[at] << 32 | who[at + lag]))
    pairs = np.unique(np.concatenate(found))
    low, high = pairs >> 32, pairs & 0xFFFFFFFF
    good = members.may_link(low, high)
    found = [pairs[good]]
    seen: set[bytes] = set()
    for start, stop in zip(edges[:-1][counts > FEW_SETS].tolist(), edges[1:][counts > FEW_SETS].tolist()):
        own = who[start:stop]
        if (name := own.tobytes()) not in seen:
            seen.add(name)
            found.append(members.crowd_pairs(own, first_only))
    pairs = np.unique(np.concatenate(found))
    pairs = pairs[members.first_here(pairs >> 32, pairs & 0xFFFFFFFF)]
    low, high = pairs >> 32, pairs & 0xFFFFFFFF
    if first_only:
        high, first = np.unique(high, return_index=True)
        low = low[first]
    return members.names[low], members.names[high]


def _likely(first_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [batch for batch in batches if len(batch)]:
            pairs = likely_pairs(pa.Table.from_batches(parts), first_only)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets share at least three quarters of their union."""
    for batch in batches:
        kept = []
        for i, (left, right) in enumerate(zip(batch["left"], batch["right"])):
            left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            both = len(left) + len(right) - len(np.union1d(left, right))
            if 100 * both >= 75 * (len(left) + len(right) - both):
                kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents of similar text: id, n_shingles, component_id, group_key and text_key.

    Words are runs of characters other than space and the controls 9 to 13,
    with A-Z lower-cased. A document's set is its distinct five-word shingles, or
    with fewer words the whole sequence. Two documents link when their sets
    share at least 75 % of their union; ``component_id`` is the smallest id that
    links reach. ``group_key`` names the group even where ids repeat. A null or blank text has an empty set and is a component of its
    own. Every input row gives a row; a null id stays null and its row counts
    for links all the same. Other columns are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", HASHED_BYTES):
            sets = shingle_sets(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["place"], part["text_key"], pa.array(list(map(len, sets)), pa.int64()), pa.array(set_keys(sets)),
                 pa.array(list(map(sketch, sets)), pa.binary())],
                ["id", "place", "text_key", "n_shingles", "set_key", "sketch"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("place", F.coalesce("id", F.lit(-(2**63)))).withColumn("text_key", F.xxhash64("text"))
    rows = stored(texts.mapInArrow(measure, "id bigint, place bigint, text_key bigint, n_shingles bigint, set_key bigint, sketch binary"), "shingle-sets")
    parts = shuffle_partitions(docs)
    found = stored(shared_signatures(signature_blocks(texts, common_shingles(texts), 4 * parts), parts), "shared-signatures")
    links = _links(texts, rows, stored(distinct_gatherings(found), "gatherings"))
    smallest = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    classes = connected_components(links)
    named = stored(smallest.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
                   .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component")), "set-classes")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(lowest, "component").select("set_key", "component", "component_id"), "component-ids")
    result = join_measured(rows, labels, "set_key", "left", 16)
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("component").alias("group_key"), "text_key")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of similar texts, with all its columns; rows without words all stay.

    The document with the smallest id of its group stays. Of rows that repeat
    its id and text, one stays.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    groups = similar_documents(docs, id_col, text_col).where("n_shingles > 0").groupBy("group_key", F.col(id_col).alias("_id"), F.col("text_key").alias("_same"))
    texts = stored(groups.agg(F.count("*").alias("copies")), "similar-groups")
    stay = texts.groupBy("group_key").agg(F.min(F.struct(F.col("_id"), "_same", "copies")).alias("s"), F.sum("copies").alias("rows"))
    larger = stay.where("rows > 1")
    gone = stored(texts.join(larger, "group_key").where("not (_id <=> s._id and _same = s._same)").select("_id", "_same"), "similar-dropped")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (key == F.col("_same"))
    left = join_measured(docs, gone, same, "left_anti", 16)
    repeated = stored(stay.where("s.copies > 1").select("s._id", "s._same"), "similar-repeated")
    if repeated.isEmpty():
        return left
    once = join_measured(left, repeated, same, "left_semi", 16).dropDuplicates([id_col, text_col])
    return join_measured(left, repeated, same, "left_anti", 16).unionByName(once)


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text", HASHED_BYTES):
        sets = shingle_sets(part["text"])
        items = pa.array([s.tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(set_keys(sets)), items], ["set_key", "items"])


def _links(texts: DataFrame, rows: DataFrame, found: DataFrame) -> DataFrame:
    """Verified links between different sets that suffice to connect every component."""
    members = found.select(F.col("set").alias("set_key")).distinct()
    holders = rows.groupBy("set_key").agg(F.min(F.struct("place", "text_key")).alias("at")).select("set_key", "at.*")
    holders = stored(
        rows.join(holders.join(members, "set_key"), ["set_key", "place", "text_key"], "left_semi")
        .select("set_key", "place", "text_key", "n_shingles", "sketch").dropDuplicates(["set_key"]),
        "candidate-sketches",
    )

    def verified(members: DataFrame, first_only: bool) -> DataFrame:
        ordered = F.concat(F.array_sort(F.collect_set("signature")), F.array_repeat(F.lit(_NO_SIGNATURE), LOWEST))
        lowest = members.groupBy("set").agg(F.slice(ordered, 1, LOWEST).alias("lowest"))
        described = members.join(lowest, "set").join(holders.select(F.col("set_key").alias("set"), F.col("n_shingles").alias("size"), "sketch"), "set")
        described = described.select("signature", "set", "part", "size", "sketch", "lowest").repartition(shuffle_partitions(found), "signature")
        likely = stored(described.mapInArrow(_likely(first_only), "a bigint, b bigint").distinct(), "likely-pairs")
        keys = likely.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        needed = stored(holders.join(keys, "set_key").select("place", "text_key").distinct(), "candidate-texts")
        wanted = join_measured(texts, needed, ["place", "text_key"], "left_semi", 16).select("text")
        sets = stored(wanted.mapInArrow(_whole_sets, "set_key bigint, items binary"), "candidate-sets")
        both = likely.join(sets.select(F.col("set_key").alias("a"), F.col("items").alias("left")), "a")
        both = both.join(sets.select(F.col("set_key").alias("b"), F.col("items").alias("right")), "b")
        return stored(both.select("a", "b", "left", "right").mapInArrow(_verify, "a bigint, b bigint"), "verified-links")

    # Most groups are joined while each set meets others at one signature only.
    links = verified(_most_shared(found.withColumn("part", F.col("set"))), True)
    links = links.union(verified(_still_apart(found, links), True))
    return links.union(verified(_still_apart(found, links), False))


def _most_shared(found: DataFrame) -> DataFrame:
    """Each set at the one of its signatures that most sets have."""
    counts = found.groupBy("signature").agg(F.count("*").alias("n"))
    best = found.join(counts, "signature").groupBy("set", "part").agg(F.max(F.struct("n", "signature")).alias("best"))
    return best.select("best.signature", "set", "part")


def distinct_gatherings(found: DataFrame) -> DataFrame:
    """Keep one of the signatures that bring the very same sets together, since the others show the same pairs."""
    # Two checksums and a count stand for the list of sets, which may be long.
    lists = found.groupBy("signature").agg(F.count("*").alias("n"), F.bit_xor("set").alias("x"), F.bit_xor(F.xxhash64("set")).alias("y"))
    return found.join(lists.groupBy("n", "x", "y").agg(F.min("signature").alias("signature")), "signature", "left_semi").select("signature", "set")


def _still_apart(found: DataFrame, links: DataFrame) -> DataFrame:
    """(signature, set, part) of the signatures whose sets are in more than one component so far."""
    classes = stored(connected_components(links).withColumnRenamed("node", "set"), "components")
    members = join_measured(found, classes, "set", "left", 16).select("signature", "set", F.coalesce("component", "set").alias("part"))
    apart = members.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return stored(members.join(apart.select("signature"), "signature", "left_semi"), "open-candidates")
