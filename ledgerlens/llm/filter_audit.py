"""What each filter of a chain really contributes, whatever the order the filters run in.

Filters overlap, so how many documents a filter removes depends on which ones
ran before it. The audit reports every order, and each filter's share averaged
over all orders (its Shapley value).

A part of the corpus is reduced to one count per combination of failed filters,
at most 32 for five filters. They define a game: a coalition of filters is
worth the documents that at least one of them removes. The game's potential
(Hart and Mas-Colell) follows recursively from the values of all coalitions. A
filter's Shapley value is the potential of all filters minus that of all but
this one, and what a filter removes at a step is the difference between two
coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import join_measured, stored

PARTS_PER_BATCH = 20


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text that is not null, by letter: true where the text fails.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are A to Z. D: any of ``#$%&*|``. Words are runs of characters other
    than space and the controls 9 to 13, compared exactly; a text without
    characters fails A alone.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def document_failures(docs: DataFrame, id_column: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Which filters each document fails: id, part, A to D of ``text_failures``, and E.

    E fails a document whose text is also that of a smaller id, wherever that
    document is. A null text counts as empty, a null part as empty text. Rows that
    repeat an id and its text fail E together or not at all, and a row without an id
    fails E where any row with an id has its text.
    """
    cleaned = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                          F.coalesce(text, F.lit("")).alias("body"))
    found = stored(cleaned.select("id", "part", F.unhex(F.sha2("body", 256)).alias("digest"),
                                  *[c.alias(k) for k, c in text_failures(F.col("body")).items()]), "filter-failures")
    copied = found.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copied = stored(copied.where("n > 1 and first is not null").select("digest", "first"), "copied-texts")
    later = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    return join_measured(found, copied, "digest", "left", 48).select(
        F.col("id").alias(id_column), F.col("part").alias(part), *"ABCD", later.alias("E"))


def _games(filters: Sequence[str]) -> tuple[np.ndarray, list[tuple[str, int, int, int]]]:
    """Which failure patterns each coalition removes, and (order, step, filter, filters before) of every step."""
    masks = np.arange(1 << len(filters))
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order):
            steps.append(("".join(filters[j] for j in order), step + 1, i, before))
            before |= 1 << i
    return ((masks[:, None] & masks[None, :]) != 0).astype(np.int64), steps


def potentials(values: np.ndarray) -> np.ndarray:
    """The potential of every coalition, times the number of orders of all filters so that it is a whole number.

    ``values`` has a row per coalition, numbered by the bits of its filters. The
    empty coalition has potential 0; any other has its value plus the potentials
    of the coalitions that lack one of its filters, divided by its size.
    """
    scaled = values * factorial(len(values).bit_length() - 1)
    found = np.zeros_like(scaled)
    for mask in range(1, len(values)):
        members = [1 << i for i in range(mask.bit_length()) if mask >> i & 1]
        found[mask] = (scaled[mask] + sum(found[mask ^ i] for i in members)) // len(members)
    return found


def audit_filters(failures: DataFrame, filters: Sequence[str], part: str, losses: Mapping[str, Column]) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``filters`` names boolean columns with one-letter names, true where a row
    fails; ``losses`` maps the name of a result column to a condition on rows that
    one would rather see kept, or removed (null counts as false). Returns a row per
    part, order of filters and step: the rows kept after the step, those removed
    by it, those that fail its filter but were removed before (``redundant``) or fail no
    other filter (``unique_fails``), the removed ones of each condition, and
    ``shapley``, what the filter removes added up over all orders. An empty table has no parts.
    """
    mask = sum(F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters))
    patterns = failures.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"loss{i}") for i, c in enumerate(losses.values())])
    counts = ["n", *[f"loss{i}" for i in range(len(losses))]]
    # At most one entry per combination of failed filters.
    parts = patterns.groupBy("part").agg(F.collect_list(F.struct("mask", *counts)).alias("patterns"))
    measures = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    schema = T.StructType([T.StructField(part, failures.schema[part].dataType), T.StructField("filter_order", T.StringType()),
                           T.StructField("step", T.IntegerType()), *[T.StructField(m, T.LongType()) for m in measures]])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removes, steps = _games(filters)
        orders, numbers = [s[0] for s in steps], np.array([s[1] for s in steps], dtype=np.int32)
        acting, before = np.array([s[2] for s in steps]), np.array([s[3] for s in steps])
        after, everyone = before | 1 << acting, len(removes) - 1
        for batch in (b.slice(i, PARTS_PER_BATCH) for b in batches for i in range(0, len(b), PARTS_PER_BATCH)):
            columns = []
            for entries in batch["patterns"].to_pylist():
                seen = np.zeros((len(removes), len(counts)), dtype=np.int64)
                for e in entries:
                    seen[e["mask"]] = [e[c] for c in counts]
                value = removes @ seen
                removed = value[after] - value[before]
                fails, potential = value[1 << acting, 0], potentials(value[:, 0])
                columns.append(np.column_stack([
                    seen[:, 0].sum() - value[after, 0], removed[:, 0], fails - removed[:, 0],
                    value[everyone, 0] - value[everyone ^ 1 << acting, 0], removed[:, 1:],
                    potential[everyone] - potential[everyone ^ 1 << acting]]))
            rows = np.concatenate(columns)
            names = batch["part"].take(pa.array(np.repeat(np.arange(len(batch)), len(steps))))
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(orders * len(batch)), pa.array(np.tile(numbers, len(batch))), *[pa.array(c) for c in rows.T]],
                names=schema.names)

    return parts.mapInArrow(audit, schema)
