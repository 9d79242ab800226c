"""Scores by cross-entropy difference between two n-gram models that share one vocabulary.

The background model counts all documents, the target model those marked as
target. A document's score is the mean, over its words, of the background
model's advantage in bits: below zero, the document reads like the target. Its
own words are left out of the counts that score it.

A word's loss is the mean of its losses in a unigram and a bigram model, both
smoothed. It splits into terms of the word, of its word pair and of the word
before. Each n-gram therefore travels once, as a hash in a packed block, to where
all its occurrences meet; there it is counted for both models and its terms are
summed per document. The most frequent n-grams stay where they are: their counts,
of which there are at most twice ``FREQUENT_EVERY``, go to the documents instead,
so no block grows with one common word. No n-gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import bound_batches, shuffle_partitions
from ledgerlens.llm.text_hashes import chunks, hash_words, mix, text_bytes

SMOOTHING = 1.0
VOCABULARY_SKETCH = 4096
FREQUENT_EVERY = 20_000
BLOCK_BYTES = 8_000_000
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def vocabulary_size(texts: DataFrame) -> int:
    """Distinct words of all texts, from the smallest word hashes (within about 2 %)."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, dtype=np.uint64)
        for part in chunks(batches, "text"):
            words = np.unique(hash_words(*text_bytes(part["text"])).hashes >> np.uint64(1))
            found = np.unique(np.concatenate([found, words[:VOCABULARY_SKETCH]]))[:VOCABULARY_SKETCH]
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["word"])

    hashes = texts.select("text").mapInArrow(least, "word bigint").distinct().orderBy("word").limit(VOCABULARY_SKETCH)
    count, last = hashes.agg(F.count("*"), F.max("word")).first()
    return count if count < VOCABULARY_SKETCH else int((count - 1) * 2**63 / last)


def _ngrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words (odd) and word pairs (even; the last with the text's end), and the text each is in."""
    words = hash_words(*text_bytes(part["text"]))
    count = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(part), dtype=np.uint32), count)
    after = np.append(words.hashes[1:], np.uint64(0))[: len(words.hashes)]
    after[words.bounds[1:][count > 0] - 1] = 0
    grams = np.concatenate([words.hashes | np.uint64(1), mix(words.hashes * _PAIR + after) & ~np.uint64(1)])
    return grams, np.concatenate([owner, owner])


def _places(names: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram stands in the sorted ``names``, and whether it does."""
    if not len(names):
        return np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=bool)
    at = np.minimum(np.searchsorted(names, grams), len(names) - 1)
    return at, names[at] == grams


class Frequent(NamedTuple):
    """The most frequent n-grams, sorted by hash, with their counts in both models."""

    names: np.ndarray
    everywhere: np.ndarray
    wanted: np.ndarray


def frequent_ngrams(texts: DataFrame, total_bytes: int, every: int) -> Frequent:
    """Exact counts of n-grams that occur once in ``every`` bytes or more.

    There are at most ``2 * every`` of them, as a text has at most two n-grams a
    byte. One that occurs twice as often as that is always among them.
    """

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found, times = np.unique(_ngrams(part)[0], return_counts=True)
            many = times * every >= text_bytes(part["text"])[1][-1]
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(times[many])], ["gram", "n"])

    sums = texts.mapInArrow(often, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    names = np.sort(sums.where(F.col("n") * every >= total_bytes).select("gram").toArrow()["gram"].to_numpy().astype(np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everywhere, wanted = np.zeros(len(names), dtype=np.int64), np.zeros(len(names), dtype=np.int64)
        for part in chunks(batches, "text"):
            grams, owner = _ngrams(part)
            at, there = _places(names, grams)
            target = np.asarray(part["target"].to_pylist(), dtype=bool)[owner]
            everywhere += np.bincount(at[there], minlength=len(names))
            wanted += np.bincount(at[there & target], minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(names))), pa.array(everywhere), pa.array(wanted)], ["at", "everywhere", "wanted"])

    counts = texts.mapInArrow(count, "at bigint, everywhere bigint, wanted bigint").groupBy("at").agg(F.sum("everywhere").alias("e"), F.sum("wanted").alias("w"))
    found = counts.orderBy("at").toArrow()
    return Frequent(names, found["e"].to_numpy(), found["w"].to_numpy())


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits as their distances from the least, in as few bytes each as these need."""
    least = values.min()
    above = values.view(np.uint64) - least.view(np.uint64)
    kind = np.min_scalar_type(above.max())
    return bytes([kind.itemsize]) + least.tobytes() + above.astype(kind).tobytes()


def _wide(packed: bytes) -> np.ndarray:
    """The numbers that ``_narrow`` has packed."""
    above = np.frombuffer(packed, f"u{packed[0]}", offset=9).astype(np.uint64)
    return (above + np.frombuffer(packed, np.uint64, 1, 1)).view(np.int64)


def _packed_ngrams(blocks: int, frequent: np.ndarray):
    """Pack the n-grams that aren't frequent: one row per block and chunk of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            grams, owner = _ngrams(part)
            rare = ~_places(frequent, grams)[1]
            grams, owner = grams[rare], owner[rare]
            block = (mix(grams) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block.astype(np.int64) << 32 | owner, kind="stable")
            grams, owner, bounds = grams[order], owner[order], np.searchsorted(block[order], np.arange(blocks + 1))
            ids, target = part["row"].to_numpy(), np.asarray(part["target"].to_pylist(), dtype=bool)
            rows = []
            for b in np.flatnonzero(bounds[1:] > bounds[:-1]).tolist():
                own, times = np.unique(owner[bounds[b] : bounds[b + 1]], return_counts=True)
                kind = (grams[bounds[b] : bounds[b + 1]] & np.uint64(1)).astype(np.uint32)
                short = (grams[bounds[b] : bounds[b + 1]] >> np.uint64(33)).astype(np.uint32) << np.uint32(1) | kind
                rows.append((b, short.tobytes(), _narrow(ids[own]), _narrow(times), np.packbits(target[own]).tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "grams", "rows", "times", "target"])

    return run


class Losses(NamedTuple):
    """Turns counts into loss differences; ``match`` scales target counts to the size of the background."""

    vocabulary: int
    match: float

    def terms(self, word: np.ndarray, everywhere: np.ndarray, wanted: np.ndarray, own: np.ndarray, in_target: np.ndarray) -> np.ndarray:
        """The term of each occurrence, without its document's ``own`` occurrences in the counts."""
        background, matched = everywhere - own, self.match * (wanted - own * in_target)
        rare = np.log2((background + SMOOTHING) / (matched + SMOOTHING))
        whole = SMOOTHING * self.vocabulary
        return np.where(word, rare - np.log2((background + whole) / (matched + whole)), rare) / 2


def _own_counts(owner: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """For each occurrence, how often its document has the n-gram."""
    _, same, own = np.unique(owner.astype(np.int64) << 32 | gram, return_inverse=True, return_counts=True)
    return own[same]


def _frequent_terms(losses: Losses, frequent: Frequent):
    """Count each document's words and sum the terms of its frequent n-grams, where the document is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            grams, owner = _ngrams(part)
            words = np.bincount(owner[: len(owner) // 2], minlength=len(part))
            at, there = _places(frequent.names, grams)
            at, owner, word = at[there], owner[there], (grams[there] & np.uint64(1)).astype(bool)
            target = np.asarray(part["target"].to_pylist(), dtype=bool)[owner]
            term = losses.terms(word, frequent.everywhere[at], frequent.wanted[at], _own_counts(owner, at), target)
            sums = np.bincount(owner, term, len(part))
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(sums, pa.float64()), pa.array(words)], ["row", "difference", "words"])

    return run


def _block_terms(losses: Losses, places: int):
    """Count every n-gram of a block for both models and sum its terms per document.

    The sums are packed by the place, one of ``places``, where a document's sums meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, ...]]] = {}
        for batch in batches:
            for block, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(block, []).append(tuple(rest))
        for block in list(held):
            parts = held.pop(block)
            grams, each = np.frombuffer(b"".join(p[0] for p in parts), np.uint32), [_wide(p[1]) for p in parts]
            rows, times = np.concatenate(each), np.concatenate([_wide(p[2]) for p in parts])
            target = np.concatenate([np.unpackbits(np.frombuffer(p[3], np.uint8), count=len(x)) for p, x in zip(parts, each)]).astype(bool)
            del parts, each
            distinct, where = np.unique(grams, return_inverse=True)
            in_target = np.repeat(target, times)
            own = _own_counts(np.repeat(np.arange(len(rows), dtype=np.int64), times), where)
            everywhere = np.bincount(where, minlength=len(distinct))
            wanted = np.bincount(where[in_target], minlength=len(distinct))
            word = (grams & np.uint32(1)).astype(bool)
            term = losses.terms(word, everywhere[where], wanted[where], own, in_target)
            starts = np.concatenate([[0], np.cumsum(times[:-1], dtype=np.int64)])
            sums, place = np.add.reduceat(term, starts), (mix(rows.view(np.uint64)) % np.uint64(places)).astype(np.int32)
            order = np.lexsort((rows, place))
            rows, sums = rows[order], sums[order].astype(np.float32)
            bounds = np.searchsorted(place[order], np.arange(places + 1))
            full = np.flatnonzero(bounds[1:] > bounds[:-1])
            packed = [[pack(x[bounds[b] : bounds[b + 1]]) for b in full] for x, pack in ((rows, _narrow), (sums, np.ndarray.tobytes))]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)], ["place", "rows", "sums"])

    return run


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the blocks have sent for each document; all of it is in one partition."""
    rows, sums = np.zeros(0, dtype=np.int64), np.zeros(0)
    for batch in batches:
        if not len(batch):
            continue
        new = np.concatenate([_wide(x) for x in batch["rows"].to_pylist()]), np.frombuffer(b"".join(batch["sums"].to_pylist()), np.float32)
        rows, where = np.unique(np.concatenate([rows, new[0]]), return_inverse=True)
        sums = np.bincount(where, np.concatenate([sums, new[1]]), len(rows))
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums, pa.float64()), pa.array(np.zeros(len(rows), dtype=np.int64))], ["row", "difference", "words"])


def cross_entropy_difference(docs: DataFrame, target_col: str, id_col: str = "doc_id", text_col: str = "text",
                             frequent_every: int = FREQUENT_EVERY) -> DataFrame:
    """Score every document: id, n_words and score, in bits per word; the lower, the more like the target.

    ``target_col`` is a BOOLEAN column that marks the target model's documents;
    null counts as false. A text without words has a null score. Documents that
    repeat an id count as one text, with one row. Without
    any target document all words are equally unlikely there, and scores only
    show how common a document's words are. ``frequent_every`` says which n-grams
    count as frequent; it changes how the work is spread, not the scores. Other
    columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("row"), F.coalesce(F.col(target_col), F.lit(False)).alias("target"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bound_batches(docs)
    size = F.octet_length("text")
    everything, target = texts.agg(F.sum(size), F.sum(F.when(F.col("target"), size))).first()
    blocks = max(shuffle_partitions(docs), (everything or 0) // BLOCK_BYTES)
    frequent = frequent_ngrams(texts, everything or 0, frequent_every)
    losses = Losses(vocabulary_size(texts), everything / target if target else 1.0)
    packed = texts.mapInArrow(_packed_ngrams(blocks, frequent.names), "block int, grams binary, rows binary, times binary, target binary")
    terms = packed.repartition(blocks, "block").mapInArrow(_block_terms(losses, blocks), "place int, rows binary, sums binary")
    terms = terms.repartition(blocks, "place").mapInArrow(_document_sums, "row bigint, difference double, words bigint")
    terms = terms.union(texts.mapInArrow(_frequent_terms(losses, frequent), terms.schema))

    totals = terms.groupBy("row").agg(F.sum("difference").alias("difference"), F.sum("words").alias("n_words"))
    rows = texts.select("row").join(totals, "row", "left").groupBy("row").agg(F.first("difference").alias("difference"), F.first("n_words").alias("n_words"))
    own = F.when(F.col("row") > -(2**63), F.col("row"))
    return rows.select(own.alias(id_col), F.coalesce("n_words", F.lit(0)).alias("n_words"), F.try_divide("difference", "n_words").alias("score"))
