"""Main-text extraction with a style tree per site.

Pages of one host share templates. Their element paths are merged into one tree
per host, and each node gets an importance: the entropy of its child tags
(presentation) and of its texts (content) over the host's pages, whichever is
larger, where 1 means that all pages differ. Copies of a page count once, so that
an article copied often isn't taken for a template. Nodes of low importance repeat from
page to page and are removed, besides elements whose tag, role or class says
that they hold no article text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, stored
from ledgerlens.llm.text_hashes import chunks

MIN_PAGES = 10
MIN_IMPORTANCE = 0.2

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr br img""".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_SCOPES = frozenset("div article section main body ul ol dl table tbody thead tfoot blockquote".split())
_MAIN = frozenset(("article", "main"))
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
_NOISE_TAGS = frozenset("head nav footer aside form button select svg dialog menu object canvas audio video".split()) | _RAW
# Words that mark what surrounds an article, where a class, id or role consists of them.
_NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead
    cookie cookies consent gdpr notice notices notification alert popup modal overlay dialog newsletter subscribe
    comment comments disqus respond replies share sharing social related recommended widget search login signup""".split())
# Words that may stand beside them without a meaning of their own, as in "site-footer" or "ad-slot".
_PLAIN_NAMES = frozenset("site page top bottom bar box block wrap wrapper container area inner slot unit list links buttons message".split())


def _names_noise(names: list[str]) -> bool:
    """Whether one of the names says that an element holds no article text, as "cookie-notice" does and "has-sidebar" doesn't."""
    for words in map(set, map(_WORD.findall, names)):
        if words & _NOISE_NAMES and words <= _NOISE_NAMES | _PLAIN_NAMES:
            return True
    return False


def read_blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """The text blocks of a page in order: (node, marked as noise, inside the main element, text).

    A node is the path of tags and first classes above the text. Comments,
    scripts and styles give no block. Unclosed elements end where HTML lets them end.
    The main element is never noise, whatever is around it.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    words: list[str] = []
    place = 0

    def flush() -> tuple[str, bool, bool, str] | None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        top = next(x for x in reversed(stack) if x[0] not in _INLINE)
        return (top[1], stack[-1][2], top[3], text) if text else None

    def ended(name: str) -> Iterator[tuple[str, bool, bool, str]]:
        """Close the innermost element of this name, and all inside it."""
        depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
        if depth:
            if any(x[0] not in _INLINE or x[2] != stack[depth - 1][2] for x in stack[depth:]) and (block := flush()):
                yield block
            del stack[depth:]

    while place < len(page):
        tag = _TAG.search(page, place)
        words.append(page[place : tag.start() if tag else len(page)])
        if not tag:
            break
        place = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            yield from ended(name)
            continue
        if name in _VOID:
            if name == "hr" and (block := flush()):
                yield block
            words.append(" " if name == "br" else "")
            continue
        if name in _RAW:
            end = re.compile(f"</{name}[^>]*>", re.I).search(page, place)
            place = end.end() if end else len(page)
            continue
        names = {a.lower(): v.strip("\"'").lower().split() for a, v in _ATTRIBUTE.findall(tag[3])} if tag[3].strip() else {}
        if name not in _INLINE:
            for open_name, *_ in reversed(stack):
                if open_name in _CLOSES_ITSELF and (open_name == name or open_name == "p"):
                    yield from ended(open_name)
                    break
                if open_name in _SCOPES:
                    break
        above = stack[-1]
        main = name == "main" or names.get("role") == ["main"]
        within = above[3] or main or name in _MAIN
        noise = "hidden" in names or not main and (
            above[2] or name in _NOISE_TAGS or name == "header" and not above[3]
            or name != "body" and any(_names_noise(names.get(a, [])) for a in ("class", "id", "role")))
        if (name not in _INLINE or noise != above[2]) and (block := flush()):
            yield block
        stack.append((name, f"{above[1]}/{name}" + (f".{names['class'][0]}" if names.get("class") else ""), noise, within))
    if block := flush():
        yield block


def extract(page: str, repeated: frozenset[str] = frozenset()) -> str:
    """The main text of a page: its blocks joined by blank lines, without noise and the site's repeated nodes.

    Where the page has an article or main element, only text in it counts.
    Plain paragraphs, headings and lists in it stay even if the site repeats
    them, as copies of one article do.
    """
    blocks = [b for b in read_blocks(page) if not b[1]]
    inside = [b for b in blocks if b[2]]

    def stays(node: str, within: bool) -> bool:
        return node not in repeated or within and node.rpartition("/")[2] in _TEXT | _MAIN

    return "\n\n".join(text for node, _, within, text in inside or blocks if stays(node, within))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, every node with text: the tags below it and the text in it, both as one string.

    ``page`` is a hash of all blocks that aren't noise, the same for copies.
    """
    for part in chunks(batches, "html"):
        hosts, nodes, values, copies = [], [], [], []
        for host, page in zip(part["host"].to_pylist(), part["html"].to_pylist()):
            texts: dict[str, list[str]] = {}
            seen = hashlib.blake2b(digest_size=8)
            for node, noise, within, text in read_blocks(page or ""):
                if not noise:
                    seen.update(f"{node}\n{text}\n".encode(errors="replace"))
                if not noise and not (within and node.rpartition("/")[2] in _TEXT | _MAIN):
                    texts.setdefault(node, []).append(text)
                    parent, _, child = node.rpartition("/")
                    texts.setdefault(parent, []).append(child)
            hosts += [host] * len(texts)
            nodes += texts
            values += ["\n".join(x) for x in texts.values()]
            copies += [int.from_bytes(seen.digest(), "big", signed=True)] * len(texts)
        columns = [pa.array(x, pa.string()) for x in (hosts, nodes, values)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(copies, pa.int64())], ["host", "node", "value", "page"])


def repeated_nodes(pages: DataFrame) -> DataFrame:
    """Merge the pages of each host into one tree and list its nodes of low importance: (host, nodes).

    ``pages`` has the columns host and html. A node's importance is the entropy
    of what it holds over the different pages that have it, divided by the largest
    possible one. A node on fewer than ``MIN_PAGES`` different pages is not judged.
    """
    values = pages.select("host", "html").mapInArrow(_nodes, "host string, node string, value string, page bigint")
    different = values.select("host", "node", F.xxhash64("value").alias("value"), "page").distinct()
    counts = different.groupBy("host", "node", "value").agg(F.count("*").alias("n"))
    tree = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted"))
    importance = (F.log("pages") - F.col("weighted") / F.col("pages")) / F.log("pages")
    low = tree.where(F.col("pages") >= MIN_PAGES).where(importance < MIN_IMPORTANCE)
    return stored(low.groupBy("host").agg(F.collect_list("node").alias("repeated")), "repeated-nodes")


def url_host(url: str) -> F.Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: id, url, text (empty if there is none) and n_chars, its code points.

    A null page is empty. Pages with no URL form a site of their own. Repeated
    rows are extracted each. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(url_col).alias("host"), F.col(html_col).alias("html"))
    size = 64 + F.aggregate("repeated", F.lit(0), lambda total, node: total + F.length(node))
    joined = join_measured(rows, repeated_nodes(rows), "host", "left", size).select("id", "url", "html", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = [extract(page or "", frozenset(low or ())) for page, low in zip(part["html"].to_pylist(), part["repeated"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    found = joined.mapInArrow(run, f"id {id_type}, url string, text string, n_chars bigint")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
