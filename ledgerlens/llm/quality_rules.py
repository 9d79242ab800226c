"""Quality rules: what one document shows by itself, and lines that many documents of a host share.

A line is found by the hash of its normalised words. It counts as boilerplate of
a host when it stands in more than ``MAX_SHARE`` of the unrelated documents there,
and in more than ``max_documents``. The share keeps ordinary short lines, which
any large host repeats by chance, whatever the host's size.
Documents are told apart by what they say outside the lines that the host shares,
so a template stays one however much of each text it fills. Copies have nothing
of their own, and near copies only edited versions of shared lines; each group of
them counts about once. So a text that was copied a thousand times isn't taken
for a template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, stored
from ledgerlens.llm.text_hashes import HASHED_BYTES, SHINGLE_WORDS, chunks, hash_words, mix, text_bytes, windows

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_DOCUMENTS = 20
MAX_SHARE = 0.04
MIN_LEFT = 0.3
SHORT_LINE = 12
LINE_SHINGLES = 8

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WHITE_SPACE = " \t\n\r\x0b\x0c"


def repeated_words(runs: np.ndarray, count: int) -> int:
    """Words in five-word windows that occur twice or more among ``runs``, the text's windows."""
    _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
    often = times[where] > 1
    if not often.any():
        return 0
    edges = np.zeros(count + 1, dtype=np.int64)
    edges[: len(runs)] += often
    edges[SHINGLE_WORDS : SHINGLE_WORDS + len(runs)] -= often
    return int((np.cumsum(edges) > 0).sum())


def _line_hashes(data: np.ndarray, offsets: np.ndarray, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word, in order: hash of its words, number of words, and the text it is in."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < len(data)], breaks[breaks < len(data)]]))
    first = words_before(data, offsets, starts)
    ends = np.append(first[1:], len(words.hashes))
    full = ends > first
    first, ends, starts = first[full], ends[full], starts[full]
    if not len(first):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(first, ends - first).astype(np.uint64)
    sums = np.add.reduceat(mix(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)), first)
    return mix(sums), ends - first, np.searchsorted(offsets, starts, side="right") - 1


def _line_marks(hashes: np.ndarray, runs: np.ndarray, lines: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks that a line shares with edited versions of itself, and where each line's marks begin.

    They are the line's own hash and, up to ``SHORT_LINE`` words, a hash of the
    line without each one of its words, else its smallest shingle hashes. Under
    three words, no edited version can be told from another line.
    """
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(lines)), sizes)
    place, size = np.arange(len(owner)) - first[owner], sizes[owner]
    terms = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    gaps = np.flatnonzero((size >= 3) & (size <= SHORT_LINE))
    others = np.add.reduceat(terms, first)[owner[gaps]] - terms[gaps]
    whole = np.flatnonzero((size > SHORT_LINE) & (place + SHINGLE_WORDS <= size))
    whole = whole[np.lexsort((runs[whole], owner[whole]))]
    rank = np.arange(len(whole)) - np.searchsorted(owner[whole], owner[whole])
    least = whole[rank < LINE_SHINGLES]
    marks = np.concatenate([lines, mix(others + place[gaps].astype(np.uint64)), runs[least]])
    owners = np.concatenate([np.arange(len(lines)), owner[gaps], owner[least]])
    order = np.argsort(owners, kind="stable")
    return marks[order].view(np.int64), np.searchsorted(owners[order], np.arange(len(lines) + 1))


def words_before(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words begin before each of the byte positions ``starts``, which begin lines or texts."""
    inside = ~np.isin(data, np.array([32, 9, 10, 11, 12, 13], dtype=np.uint8))
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    counts = np.concatenate([[0], np.cumsum(inside & ~before)])
    return counts[starts]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text", HASHED_BYTES):
        texts = part["text"].fill_null("")
        data, offsets = text_bytes(texts)
        words = hash_words(data, offsets, fold_case=False)
        runs = windows(words.hashes)
        if len(data):
            lines, sizes, owners = _line_hashes(data, offsets, words)
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[offsets]
            letters = np.concatenate([[0], np.cumsum((data & 0xC0 != 0x80) & ~np.isin(data, [32, 9, 10, 11, 12, 13]))])[offsets]
        else:
            lines, sizes, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            symbols = letters = np.zeros(len(offsets), dtype=np.int64)
        line_bounds = np.searchsorted(owners, np.arange(len(part) + 1))
        measures = []
        for i, text in enumerate(texts.to_pylist()):
            start, stop = int(words.bounds[i]), int(words.bounds[i + 1])
            own = runs[start : max(start, stop - SHINGLE_WORDS + 1)]
            seen = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
            measures.append((stop - start, letters[i + 1] - letters[i], symbols[i + 1] - symbols[i],
                             len(seen) - len(set(seen)), repeated_words(own, stop - start)))
        columns = [part["id"], part["key"], part["host"]]
        columns += [pa.array(np.array([m[i] for m in measures], dtype=np.int64)) for i in range(len(_MEASURES))]
        marks, bounds = _line_marks(words.hashes, runs, lines, sizes) if len(lines) else (np.zeros(0, np.int64), np.zeros(1, np.int64))
        least = np.minimum.reduceat(marks, bounds[:-1]) if len(lines) else marks
        short_marks = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array((marks >> 32).astype(np.int32)))
        found = pa.StructArray.from_arrays([pa.array(lines.view(np.int64)), pa.array(sizes), pa.array(least), short_marks], ["line", "words", "least", "marks"])
        columns.append(pa.ListArray.from_arrays(pa.array(line_bounds.astype(np.int32)), found))
        yield pa.RecordBatch.from_arrays(columns, ["id", "key", "host", *_MEASURES, "lines"])


def measure(docs: DataFrame, id_col: str, host_col: str, text_col: str, key_col: str | None = None) -> DataFrame:
    """One stored row per document: base measures, and hash, length and marks of each line with a word.

    ``key_col`` names a BIGINT column to carry along as ``key``.
    """
    key = F.col(key_col) if key_col else F.lit(0).cast("long")
    schema = "id bigint, key bigint, host string, " + ", ".join(f"{m} bigint" for m in _MEASURES)
    found = docs.select(
        F.col(id_col).cast("long").alias("id"), key.alias("key"), F.coalesce(F.col(host_col), F.lit("")).alias("host"), F.col(text_col).alias("text")
    ).mapInArrow(_measure, schema + ", lines array<struct<line: bigint, words: bigint, least: bigint, marks: array<int>>>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "quality-measures")


def _told_apart(measured: DataFrame, max_documents: int) -> DataFrame:
    """(host, own, shared) of every document: what tells it from unrelated ones, and its lines that the host shares.

    ``own`` is the smallest mark outside the lines that more than
    ``max_documents`` documents share, and outside edited versions of such lines.
    Where nothing is left, it is the rarest of the shared lines, which copies of
    one text have in common.
    """
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.least", "l.marks")
    counts = measured.select("host", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("documents"))
    shared = stored(counts.where(F.col("documents") > max_documents), "shared-lines")
    marks = stored(
        join_measured(lines, shared, ["host", "line"], "left_semi", 56).select("host", F.explode("marks").alias("mark")).distinct()
        .withColumn("known", F.lit(True)),
        "shared-marks",
    )
    marked = join_measured(lines.withColumn("mark", F.explode("marks")).drop("marks"), marks, ["host", "mark"], "left", 48)
    judged = marked.groupBy("row", "host", "line").agg(F.min("least").alias("least"), F.max("known").alias("known"))
    rarest = F.min(F.when(F.col("documents").isNotNull(), F.struct("documents", "line")))["line"]
    return stored(
        join_measured(judged, shared, ["host", "line"], "left", 56).groupBy("row", "host").agg(
            F.coalesce(F.min(F.when(F.col("known").isNull(), F.col("least"))), rarest, F.lit(0)).alias("own"),
            F.collect_list(F.when(F.col("documents").isNotNull(), F.col("line"))).alias("shared"),
        ).drop("row"),
        "documents-told-apart",
    )


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of every line in more than ``max_documents`` and ``MAX_SHARE`` of the host's unrelated documents."""
    apart = _told_apart(measured, max_documents)
    groups = apart.select("host", "own", F.explode("shared").alias("line")).distinct()
    lines = groups.groupBy("host", "line").agg(F.count("*").alias("unrelated"))
    often = stored(lines.where(F.col("unrelated") > max_documents), "often-seen-lines")
    hosts = stored(apart.select("host", "own").distinct().groupBy("host").agg(F.count("*").alias("all_unrelated")), "host-sizes")
    frequent = join_measured(often, hosts, "host", "inner", 48).where(F.col("unrelated") > MAX_SHARE * F.col("all_unrelated"))
    return stored(frequent.select("host", "line"), "frequent-lines")


def judge(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``removed_words`` (in frequent lines), ``base_failed`` and ``kept`` to the measured rows."""
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    removed = stored(
        join_measured(lines, frequent, ["host", "line"], "left_semi", 48).groupBy("row").agg(F.sum("words").alias("removed_words")),
        "removed-words",
    )
    n, cut = F.col("n_words"), F.coalesce("removed_words", F.lit(0))
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    return (
        join_measured(measured, removed, "row", "left", 16)
        .withColumn("removed_words", cut)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (n - F.col("removed_words") >= MIN_LEFT * n))
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                     max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Base measures and verdict of every document.

    A document fails the base rules with under 10 words, or with over 20 % of its
    words in repeated five-word windows. Of the others, one is depleted, and so
    rejected, if under 30 % of its words remain without its host's frequent
    lines. A null text has no words; a null host is a host of its own name "".
    Repeated rows are judged each. Other columns are not read.
    """
    measured = measure(docs, id_col, host_col, text_col)
    verdicts = judge(measured, frequent_lines(measured, max_documents))
    return verdicts.select(F.col("id").alias(id_col), *_MEASURES, "removed_words", "base_failed", "kept")


def clean_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                    max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that the rules keep, with the host's frequent lines taken out of their texts.

    All other columns stay as they are. Rejected documents go. Rows that share
    id, host and text share the decision.
    """
    key = F.xxhash64(F.coalesce(F.col(host_col), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    measured = measure(docs.withColumn("_key", key), id_col, host_col, text_col, "_key")
    frequent = frequent_lines(measured, max_documents)
    lines = measured.select("row", "host", F.explode(F.array_distinct("lines.line")).alias("line"))
    cuts = join_measured(lines, frequent, ["host", "line"], "left_semi", 48).groupBy("row").agg(F.collect_list("line").alias("_cuts"))
    changed = judge(measured, frequent).where("not kept or removed_words > 0").join(cuts, "row", "left")
    changes = stored(
        changed.select(F.col("id").alias("_id"), F.col("key").alias("_same"), F.col("kept").alias("_kept"), "_cuts").dropDuplicates(["_id", "_same"]),
        "document-changes",
    )
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (key == F.col("_same"))
    size = 64 + 8 * F.coalesce(F.size("_cuts"), F.lit(0))
    marked = join_measured(docs, changes, same, "left", size).where("_kept is null or _kept").select(*docs.columns, "_cuts")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text_col, HASHED_BYTES):
            texts = without_lines(part[text_col], part["_cuts"].to_pylist())
            kept = part.drop_columns(["_cuts"])
            yield kept.set_column(kept.schema.get_field_index(text_col), text_col, texts)

    return marked.mapInArrow(strip, docs.schema)


def without_lines(texts: pa.Array, cuts: list[list[int] | None]) -> pa.Array:
    """Each text without the lines whose hashes are in its list."""
    if not any(cuts):
        return texts
    data, offsets = text_bytes(texts)
    lines, _, owners = _line_hashes(data, offsets, hash_words(data, offsets, fold_case=False))
    bounds, found = np.searchsorted(owners, np.arange(len(texts) + 1)), []
    for i, (text, cut) in enumerate(zip(texts.to_pylist(), cuts)):
        if text and cut:
            own, cut = iter(lines[bounds[i] : bounds[i + 1]].view(np.int64).tolist()), set(cut)
            text = "\n".join(x for x in text.split("\n") if not x.strip(WHITE_SPACE) or next(own) not in cut)
        found.append(text)
    return pa.array(found, texts.type)
