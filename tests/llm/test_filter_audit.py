"""The audit of a filter chain against running the chain in every order."""

import collections
import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from ledgerlens.llm import filter_audit

SCHEMA = "doc_id bigint, text string, source string, part string, digest string, mask int"


def made_up_rows():
    rng = random.Random(3)
    prose = lambda n, k: " ".join(rng.choices([f"w{i}" for i in range(k)], k=n))
    texts = [None, "", " \t", "A", "éÉ É", prose(50, 900), "x" * 4000]
    for _ in range(60):
        text = prose(rng.choice([20, 49, 50, 200]), rng.choice([30, 5000]))
        texts.append(rng.choice([text, text.upper(), text + " 5$", text[:-1] + " |"]))
    texts += rng.choices(texts, k=40)
    rows = [(i, t, rng.choice(["s1", "s1", "s2", "", None]), "p", "d", 1) for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9], (None, texts[9], "s1", None, None, None), (None, "only here", "s1", None, None, None)]


def plain_failures(rows):
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        same = [j for j, t, *_ in rows if (t or "") == text and j is not None]
        yield {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
               "D": bool(re.search("[#$%&*|]", text)), "E": bool(same) and (i is None or min(same) < i)}


def test_every_order_matches_running_the_filters(spark):
    rows = made_up_rows()
    fails = [(r[2] or "", r[0] is not None and r[0] % 3 == 0, f) for r, f in zip(rows, plain_failures(rows))]
    want = {}
    for part in {p for p, *_ in fails}:
        group = [(good, f) for p, good, f in fails if p == part]
        totals = collections.Counter()
        for order in permutations("ABCDE"):
            left = group
            for step, letter in enumerate(order, 1):
                out, left = [g for g in left if g[1][letter]], [g for g in left if not g[1][letter]]
                totals[letter] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), sum(f[letter] for _, f in group) - len(out),
                                                    sum(f[letter] and sum(f.values()) == 1 for _, f in group), sum(g for g, _ in out)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(totals[order[step - 1]])
    failures = filter_audit.document_failures(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = filter_audit.audit_filters(failures, "ABCDE", "source", {"good_lost": F.col("doc_id") % 3 == 0}).collect()
    assert len(got) == len(want) == 3 * 120 * 5
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_an_empty_table_has_no_parts(spark):
    failures = filter_audit.document_failures(spark.createDataFrame([], SCHEMA))
    assert filter_audit.audit_filters(failures, "ABCDE", "source", {}).collect() == []
