"""Each operator against a plain version of itself, on small made-up rows with odd cases among them."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (byte_bpe, exact_dedup, html_extraction, jaccard_join, lm_scoring, packing, quality_rules,
                            repeated_passages, url_filter, warc)
from ledgerlens.llm.jobs import tokenizer_file
from ledgerlens.llm.text_hashes import shingle_sets
from ledgerlens.session import run_folder

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, kept string, digest string"


def folded(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def made_up_texts():
    """Invented documents: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(90)
    texts = [None, "", " \n\t ", "one", "One", "a b c", "x" * 5000, "ab " * 900, "Stop!  don't\u00a0go \r\n 42 times", base, base, base.upper()]
    for _ in range(12):
        near = base.split(" ")
        near[rng.randrange(120)] = prose(1)
        texts.append(" ".join(near))
    texts += [f"{prose(60)} {passage}\n{prose(50)}" for _ in range(4)] + [prose(200) for _ in range(15)] + [prose(9000)]
    return [(i, t, "s1", "x", "y") for i, t in enumerate(texts)] + [(9, base, "s1", "x", "y"), (3, "other words here", None, None, None), (None, base, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(rows):
    return collections.Counter(tuple(map(str, r)) for r in rows)


def test_exact_copies_keep_the_largest_id(spark, docs, rows):
    index = exact_dedup.open_index(spark, run_folder(spark, "index"))
    found = exact_dedup.deduplicate(docs, index).collect()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[folded(text)].append(doc_id)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, largest[folded(t)], len(groups[folded(t)]), hashlib.sha256(folded(t).encode()).hexdigest()) for i, t, *_ in rows]
    assert counted((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in found) == counted(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_digest_index_persists_between_batches(spark, docs, rows):
    path = run_folder(spark, "index")
    first = exact_dedup.drop_copies(docs, exact_dedup.open_index(spark, path))
    assert first.columns == docs.columns
    assert first.count() == len({folded(t) for _, t, *_ in rows})
    more = spark.createDataFrame([(900, "one", "", "", ""), (901, "brand new", "", "", "")], SCHEMA)
    again = exact_dedup.deduplicate(more, exact_dedup.open_index(spark, path)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in again} == {(900, 4, False), (901, 901, True)}


def plain_sets(rows):
    for _, text, *_ in rows:
        words = WORD.findall(folded(text))
        yield frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def test_similar_texts_link_as_in_all_pairs(docs, rows):
    sets, group = list(plain_sets(rows)), list(range(len(rows)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, own in zip(rows, group) if own == g and r[0] is not None), default=None) for g in group}
    found = jaccard_join.similar_documents(docs).collect()
    assert counted((r.doc_id, r.n_shingles, r.component_id) for r in found) == counted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_linked_sets_of_any_size_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(3, 40), 100, 191, 192, 255, 256, 700]:
        for _ in range(8):
            one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            lost = int(rng.integers(0, len(one) // 4 + 1))
            added = (4 * (len(one) - lost) - 3 * len(one)) // 3
            other = np.unique(np.concatenate([one[rng.permutation(len(one))[lost:]], rng.integers(0, 2**63, max(0, added), dtype=np.uint64)]))
            common = rng.random(len(one)) < 0.3
            marks = dict(zip(one.tolist(), common.tolist()))
            assert 4 * len(np.intersect1d(one, other)) >= 3 * len(np.union1d(one, other))
            assert len(np.intersect1d(jaccard_join.signatures(one, common), jaccard_join.signatures(other, np.array([marks.get(x, False) for x in other.tolist()]))))


@pytest.mark.parametrize("size", [5, 60, 4000, 4095, 4096, 6000])
def test_sketches_never_rule_out_a_link(size):
    rng = np.random.default_rng(size)
    left = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
    right = np.unique(np.concatenate([left, rng.integers(0, 2**64, size // 3, dtype=np.uint64)]))
    sketches = [np.frombuffer(jaccard_join.sketch(s), dtype=np.uint8) for s in (left, right)]
    narrow = min(map(len, sketches))
    folded = [np.bitwise_xor.reduce(s.reshape(-1, narrow), axis=0) for s in sketches]
    assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(right) - len(left)


def test_repeated_passages_go_as_in_a_search_of_all_windows(docs, rows):
    raw, size = [(t or "").encode() for _, t, *_ in rows], 400
    times = collections.Counter(b[i : i + size] for b in raw for i in range(len(b) - size + 1))
    expected = []
    for (doc_id, *_), b in zip(rows, raw):
        covered = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - size + 1):
            if times[b[i : i + size]] > 1:
                covered[i : i + size] = True
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        kept = bytes(x for x, c in zip(b, covered) if not c)
        expected.append((doc_id, len(b), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_passages.removal_report(docs).collect()
    assert counted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == counted(expected)
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)


def test_quality_measures_match_a_plain_count(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs, marked = [tuple(words[i : i + 5]) for i in range(len(words) - 4)], set()
        times = collections.Counter(runs)
        for i, run in enumerate(runs):
            marked.update(range(i, i + 5) if times[run] > 1 else ())
        failed = len(words) < 10 or 100 * len(marked) > 20 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked), failed))
    found = quality_rules.quality_verdicts(docs).collect()
    assert counted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == counted(expected)


def test_lines_of_many_unrelated_documents_are_removed(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    footer = "all rights reserved by the owner of this invented site and its many friends"
    rows = [(i, f"{prose(40)}\n{footer}", "h", "", "") for i in range(30)] + [(100, f"{prose(2)}\n{footer}", "h", "", ""), (101, footer, "elsewhere", "", "")]
    found = {r.doc_id: r.text for r in quality_rules.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {*range(30), 101}
    assert found[101] == footer and all(footer not in found[i] for i in range(30))


def test_a_template_that_fills_most_of_each_text_is_removed_and_copied_pages_stay(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    template, footer = "\n".join(prose(15) for _ in range(6)), prose(12)
    page = [prose(n) for n in (60, 8, 40, 30)]
    texts = {"depleted": [f"{template}\n{prose(10)}" for _ in range(200)], "own": [f"{template}\n{prose(150)}" for _ in range(20)],
             "copy": ["\n".join([*page, footer])] * 120, "near": [], "other": [f"{prose(60)}\n{footer}" for _ in range(80)]}
    for i in range(120):
        lines = [x.split() for x in page]
        lines[i % 4][rng.randrange(len(lines[i % 4]))] = prose(1)
        texts["near"].append("\n".join([*map(" ".join, lines), footer]))
    hosts = {"depleted": "thin", "own": "thin"}
    rows = [(i, t, hosts.get(kind, "copied"), kind, "") for i, (kind, t) in enumerate((k, t) for k, own in texts.items() for t in own)]
    found = quality_rules.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(r.kept for r in found) == {"own": 20, "copy": 120, "near": 120, "other": 80}
    assert not any(footer in r.text or template[:80] in r.text for r in found)
    assert all(r.text == "\n".join(page) for r in found if r.kept == "copy")


def test_ordinary_lines_stay_however_large_the_host_is(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    rows = [(i, prose(30) + "\nAnd so on." * (i % 50 == 0) + "\nTerms of use" * (i % 10 == 0), "h", "", "") for i in range(1500)]
    found = {r.doc_id: r.text for r in quality_rules.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: t.replace("\nTerms of use", "") for i, t, *_ in rows}


def test_byte_tokens_equal_the_reference_encoder(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode(docs, path).collect()
    assert counted((r.doc_id, r.ids) for r in found) == counted((i, encoder.encode_ordinary(t or "")) for i, t, *_ in rows)
    assert counted((r.doc_id, r.decoded_sha256) for r in found) == counted((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    with open(path, "rb") as file:
        codec = byte_bpe.MergeReplay(file.read().splitlines())
    rng = random.Random(5)
    texts = ["".join(rng.choices("aabc'st  \t\n\x1c\x85\u00a0\u3000é漢1²!🙂", k=60)) for _ in range(500)]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in codec.encode_many(texts)] == [encoder.encode_ordinary(t) for t in texts]


def test_packed_sequences_hold_every_token_once(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected, total = [], 0
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        total += len(ids)
        expected += [(doc_id, k, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
    found = packing.pack_documents(docs, path).collect()
    assert counted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == counted(expected)
    places = collections.defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048
    assert len(places) <= -(-total // 2048) + 1


def test_words_are_encoded_in_parts_as_in_their_text():
    # Odd words made up for the test: contractions, combining marks, letters with unusual lower case, special tokens.
    texts = ["Don't DON'T o'sullivan's 'test a's'll", "J\u030cx H\u0331 Ja\u0300 a,\u0301 \u017fK \u212a", "\u0130stanbul ΣΑΣ Σ, ß µm Ÿ ÿ×÷ aªº É,é",
             "a<|endoftext|>b <|startoftext|>x foo~bar ~ ~~ a~", "x\ty\r\nz\x0bq a\u00a0b a\u00ad 1a2 a_b", " ", "", "日本語abc abc日本 Привет,привет"]
    tokens = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    whole = [tokens.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in tokens.encode_many(texts)] == whole
    tokens.parts_letters, tokens.known = False, {}
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in tokens.encode_many(texts)] == whole


def test_words_of_letters_skip_the_steps_before_the_model():
    tokens, whole = packing.WordTokens(tokenizer_file("word_bpe_49k.json")), []
    tokens.learn_whole, learn_whole = lambda words: (whole.extend(words), learn_whole(words)), tokens.learn_whole
    tokens.encode_many(["River, river. Élan: (plan) river,", "river; élan."])
    assert sorted(whole) == ["(plan)", ",", ".", ":", ";"]


def test_words_learned_first_stay_known(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 4)
    tokens = packing.WordTokens(tokenizer_file("word_bpe_49k.json"))
    for text in ("the", "of", "river plan", "stone moss", "the fern"):
        assert np.frombuffer(tokens.encode_many([text])[0], dtype="<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert list(tokens.known)[:2] == ["the", "of"] and "river" not in tokens.known


def test_best_fit_takes_the_tightest_room():
    sequences, offsets = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert sequences.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


PAGES = "page_id bigint, url string, html string, text string, host string"


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div><!-- no --><article><h1>Fish &amp; chips</h1>
      <p><b>One<br>two<p>three\n  four</p><form>Name <input></form><aside>More</aside><ul><li>five<li>six</ul>
      <section id="comments"><p>First!</p></section></article><footer>&copy; me</footer></body></html>"""
    rows = [(1, "http://a.b/x", page, "t", "h"), (2, None, None, None, None), (3, "http://a.b/y", "plain words < 3", "", ""), (3, "", "", "", "")]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    text = "Fish & chips\n\nOne two\n\nthree four\n\nfive\n\nsix"
    assert counted((r.page_id, r.url, r.text, r.n_chars) for r in found) == counted(
        [(1, "http://a.b/x", text, len(text)), (2, None, "", 0), (3, "http://a.b/y", "plain words < 3", 15), (3, "", "", 0)])


@pytest.mark.parametrize("page", [
    '<div class="site-content has-sidebar"><article>{}</article></div>', '<main class="main with-sidebar">{}</main>',
    '<article class="post comments-open">{}</article>', '<div class="sidebar"><main>{}</main></div>', "<form id=page><div role='main'>{}</div></form>",
    '<article>{}</article><div id="site-footer">x</div><div class="wide ad-slot">x</div><div class="cookie-notice">x</div>'])
def test_layout_names_do_not_hide_the_article(page):
    text = '<h1>Shares</h1><p class="share-price">Up by 3</p><div class="comments">First!</div>'
    assert html_extraction.extract(f"<body>{page.format(text)}</body>") == "Shares\n\nUp by 3"


def test_nodes_that_a_site_repeats_are_removed(spark):
    page = "<body><div class='x'>Same words on every page</div><div class='y'><p>Story number {0} is about {0}</p></div></body>"
    rows = [(i, f"http://site.example/{i}", page.format(i), "", "") for i in range(30)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.text for r in found} == {f"Story number {i} is about {i}" for i in range(30)}


def test_a_page_copied_often_keeps_its_text_and_that_of_its_site(spark):
    page = "<body><div class='x'>Same words on every page</div><div class='y'>Story number {0} is about {0}</div></body>"
    stories = [0] * 570 + list(range(1, 31))
    rows = [(i, f"http://site.example/{i}", page.format(n), "", "") for i, n in enumerate(stories)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story number {n} is about {n}" for i, n in enumerate(stories)}


def test_archives_give_back_every_page(spark):
    rows = [(5, "http://a/\n1", "é" * 9, "", ""), (2, "http://a/2", "é" * 9, "", ""), (7, None, None, "", ""), (8, "u", "", "", ""), (9, "v", "x" * (17 << 20), "", "")]
    pages, path = spark.createDataFrame(rows, PAGES), run_folder(spark, "archives")
    warc.write_archives(pages, path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        2: ("response", None), 5: ("revisit", 2), 7: ("response", None), 8: ("revisit", 7), 9: ("response", None)}
    for page_id, _, page, *_ in rows:
        payload, r = (page or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload == (None if r.record_type == "revisit" else payload)


def test_damaged_records_are_refused():
    record = next(warc.read_members(warc.encode_record(1, "u", b"payload", None)))
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record.replace(b"payload\r\n", b"paXload\r\n"), record[:-5]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    with pytest.raises(ValueError):
        list(warc.read_members(warc.encode_record(1, "u", b"payload", None)[:-9]))


def test_rules_and_templates_judge_urls(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    urls = {"http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
            "x://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"), "x://m.example.com/de/#a": ("m.example.com", "/de/", "example.com/de/", "block"),
            "no host": ("", "", None, "allow"), None: ("", "", None, "allow")}
    bad = [(f"http://mix.example/{kind}/{i}", kind == "good") for kind in ("good", "spam") for i in range(40)]
    rows = [(i, u, None) for i, u in enumerate(urls)] + [(100 + i, u, g) for i, (u, g) in enumerate(bad)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, good boolean"), rules).collect()}
    for i, expected in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == expected
    assert {(r.template, r.verdict) for i, r in found.items() if i >= 100} == {("/good/*", "allow"), ("/spam/*", "block")}


def test_scores_tell_unseen_target_documents_from_others(spark):
    rng = random.Random(2)
    kinds = {True: [f"calm{i}" for i in range(30)], False: [f"loud{i}" for i in range(30)]}
    rows = [(i, " ".join(rng.choices(kinds[i % 2 == 0], k=30)), i % 2 == 0 and i < 150) for i in range(200)] + [(900, None, None), (None, "calm1 calm2", True)]
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(spark.createDataFrame(rows, "doc_id bigint, text string, wanted boolean"), "wanted").collect()}
    assert len(scores) == len(rows) and scores[900] is None
    assert max(scores[i] for i in range(150, 200, 2)) < min(scores[i] for i in range(151, 200, 2))


def test_scores_equal_a_plain_count_however_many_ngrams_are_frequent(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", [40, 20, 10, 5, 2, 1, 1, 1], k=rng.randint(0, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id bigint, text string, wanted boolean")
    grams = [collections.Counter(w := t.split()) + collections.Counter(zip(w, w[1:] + [None])) for t in texts]
    everywhere, wanted = sum(grams, collections.Counter()), sum(grams[::3], collections.Counter())
    match = sum(map(len, texts)) / sum(map(len, texts[::3]))

    def score(i):
        total = 0
        for gram, n in grams[i].items():
            all_, target = everywhere[gram] - n, match * (wanted[gram] - n * (i % 3 == 0))
            total += n * (math.log2((all_ + 1) / (target + 1)) - isinstance(gram, str) * math.log2((all_ + 8) / (target + 8))) / 2
        return total / len(texts[i].split()) if texts[i] else None

    for every in (1, 20, 10**6):
        found = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, "wanted", frequent_every=every).collect()}
        assert found == {i: pytest.approx(score(i)) for i in range(60)}


def test_document_ids_travel_in_few_bytes():
    for ids, size in (([7_000_000_000, 7_000_000_201], 1), ([5, 70_000], 4), ([-(2**63), 2**63 - 1], 8), ([3], 1)):
        packed = lm_scoring._narrow(np.array(ids, dtype=np.int64))
        assert lm_scoring._wide(packed).tolist() == ids and len(packed) == 9 + size * len(ids)


def test_empty_tables_give_empty_results(spark, no_docs):
    no_pages = spark.createDataFrame([], PAGES)
    index = exact_dedup.open_index(spark, run_folder(spark, "index"))
    results = [exact_dedup.drop_copies(no_docs, index), jaccard_join.one_per_group(no_docs), repeated_passages.remove_repeats(no_docs), quality_rules.clean_documents(no_docs),
               packing.pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")), byte_bpe.encode(no_docs, tokenizer_file("byte_bpe_50k.tiktoken")),
               html_extraction.extract_main_text(no_pages), warc.archive_round_trip(no_pages),
               url_filter.judge_urls(no_pages.selectExpr("page_id", "url", "true as good"), [("block", "net/")]),
               lm_scoring.cross_entropy_difference(no_docs.selectExpr("doc_id", "text", "true as wanted"), "wanted")]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_passages_leave_the_texts(spark):
    rng = random.Random(17)
    prose = lambda n: " ".join("".join(rng.choices("abcdeéß", k=6)) for _ in range(n))
    passage = prose(40)
    own = [(prose(60), prose(60)) for _ in range(6)]
    texts = [f"{a} {passage} {b}" for a, b in own] + [prose(100), None, "short"]
    frame = spark.createDataFrame([(i, t, "s", None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(frame, passage=200, anchor=50).collect()}
    assert len(got) == len(texts) and all(got[i] == texts[i] for i in range(6, 9))
    assert all(passage not in got[i] and len(got[i]) <= len(a) + len(b) + 2 for i, (a, b) in enumerate(own))
    # Letters next to the passage may agree by chance and go with it.
    assert all(got[i].startswith(a[:-5]) and got[i].endswith(b[5:]) for i, (a, b) in enumerate(own))


def test_common_shingles_are_counted_over_all_texts(spark):
    # Made up: each phrase is in exactly four of 400 texts, the fewest that make it common.
    phrases = [f"one two three four five{i}" for i in range(100)]
    texts = spark.createDataFrame([(f"{phrases[i % 100]} {i}a {i}b",) for i in range(400)], "text string")
    expected = np.unique(np.concatenate(shingle_sets(pa.array(phrases))))
    assert jaccard_join.common_shingles(texts).tolist() == expected.tolist()


@pytest.mark.parametrize("measure, names", [(jaccard_join._whole_sets, ["text"]), (quality_rules._measure, ["id", "key", "host", "text"])])
def test_hashing_takes_few_texts_into_memory_at_once(measure, names):
    text = "some words of a made-up text " * 700
    columns = {"id": range(100), "key": range(100), "host": ["h"] * 100, "text": [text] * 100}
    sizes = [len(b) for b in measure(iter([pa.RecordBatch.from_pydict({n: list(columns[n]) for n in names})]))]
    assert sum(sizes) == 100 and max(sizes) * len(text) <= 500_000
