"""Extract the main text of web pages by deducing the template their host fills in.

Every token of a page, a tag or a text in its place, has an occurrence vector: how often it occurs on
each page of the host. Tokens with the same vector on most pages were written by the same template, and
such classes, nested by their place in the page, make up the template. What stands in the remaining
slots is content; of that, slots for menus, notices, adverts, forms and comments are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitnet.llm.words import mix

LEAST_PAGES = 5
LEAST_SHARE = 0.8
LEAST_TOKENS = 2
BLOCK_TOKENS = 4_000_000

# A quote opens an attribute's value only right after an equals sign.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements, and names in class, id or role, that hold no main text.
OTHER_ELEMENTS = frozenset("nav header footer aside form button select dialog menu head".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies reply "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that make a compound name say something about an element's surroundings, as in "has-sidebar".
STATE_WORDS = frozenset("closed disabled enabled has no off on open with without".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
# Names of elements whose articles answer or follow an earlier one.
FOLLOWING_NAMES = frozenset("comment comments disqus related replies reply".split())


def _plain_names(named: str) -> set[str]:
    """The names in a text, and the first and last words of compound ones such as "comment-list"."""
    names = set(named.split())
    for name in list(names):
        words = _WORD.findall(name)
        if len(words) > 1 and STATE_WORDS.isdisjoint(words):
            names |= {words[0], words[-1]}
    return names


class _Open:
    """An element: its name, the hash of its place, and what its text counts as.

    ``named`` tells whether its class, id or role calls it other than main text. That is withdrawn if an
    article or main element turns up inside, so it holds only when the page has ended. ``follows`` tells
    whether articles inside are comments on an earlier or outer one, or teasers beside it.
    """

    __slots__ = ("name", "place", "around", "other", "main", "named", "follows", "holds_main")

    def __init__(self, name: str, place: int, around: _Open | None = None):
        self.name, self.place, self.around = name, place, around
        self.other = self.main = self.named = self.follows = self.holds_main = False


def page_tokens(html: str) -> Iterator[tuple[int, str | None, bool, _Open]]:
    """Tags and texts of a page in order.

    Yields (hash of the token in its place, text or None for a tag, starts a block, the element).
    Elements end with their end tag or with that of an element around them; a paragraph also ends where
    the next block starts.
    """
    stack = [_Open("", 0)]
    at, breaks, had_article = 0, True, False

    def text(end: int):
        nonlocal breaks
        top = stack[-1]
        if end > at and not (raw := html[at:end]).isspace():
            yield xxhash.xxh3_64_intdigest(raw, seed=top.place), raw, breaks, top
            breaks = False
        elif end > at and not breaks:
            yield 0, " ", False, top

    end_of_tag = 0
    for tag in iter(lambda: _TAG.search(html, end_of_tag), None):
        yield from text(tag.start())
        at = end_of_tag = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        breaks |= name in BLOCKS
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name == "br" and not breaks:
            yield 0, " ", False, stack[-1]
        if name in VOID or tag[3].endswith("/") and name not in BLOCKS:
            continue
        if name in BLOCKS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in BLOCKS), 0)
            if stack[depth].name == "p" and depth:
                del stack[depth:]
        if name in RAW:
            ends = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end_of_tag = ends.end() if ends else len(html)
            continue
        named = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(tag[3])).lower() if "=" in tag[3] else ""
        top = stack[-1]
        place = xxhash.xxh3_64_intdigest(" ".join([name, *sorted(set(_WORD.findall(named)))]), seed=top.place)
        names = _plain_names(named)
        new = _Open(name, place, top)
        # The header of an article holds its headline.
        new.other = name in OTHER_ELEMENTS and not (name == "header" and top.main)
        new.main = top.main or name in MAIN_ELEMENTS
        new.follows = top.follows or name == "article" or had_article and not names.isdisjoint(FOLLOWING_NAMES)
        had_article |= name == "article"
        if name == "main" or name == "article" and not top.follows:
            around = top
            while around and not around.holds_main:
                around.holds_main, around.named = True, False
                around = around.around
        else:
            new.named = name not in ("html", "body") and not names.isdisjoint(OTHER_NAMES)
        stack.append(new)
        yield place, None, True, new
    yield from text(len(html))


def main_text(html: str, is_template) -> str:
    """The text in the slots of a page, a line for each block.

    If the page has an article or main element with text, only text inside it counts, and none of it is
    taken for template. ``is_template`` tells whether a token hash belongs to the host's template.
    """
    found: dict[bool, list[list[str]]] = {True: [], False: []}
    open_block = {True: False, False: False}
    for token, text, breaks, element in list(page_tokens(html)):
        if text is None:
            element.other |= element.named or element.around.other
            continue
        main, other = element.main, element.other
        if breaks:
            open_block = {True: False, False: False}
        if other or not main and token and is_template(token):
            continue
        if not open_block[main]:
            found[main].append([])
            open_block[main] = True
        found[main][-1].append(text)
    for blocks in (found[True], found[False]):
        lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks)
        if text := "\n".join(line for line in lines if line):
            return text
    return ""


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The token hashes of each page as raw bytes."""
    for batch in batches:
        tokens = [np.array([t for t, *_ in page_tokens(html or "") if t], np.uint64).tobytes() for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.binary())], ["host", "page", "tokens"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and token of a batch: pages, and a sum over pages that tells occurrence vectors apart."""
    for batch in batches:
        own = [np.frombuffer(t, np.uint64) for t in batch.column(2).to_pylist()]
        host = batch.column(0).to_numpy().view(np.uint64)
        page = mix(batch.column(1).to_numpy().view(np.uint64))
        token, row = np.concatenate([np.empty(0, np.uint64), *own]), np.repeat(np.arange(len(own)), [len(t) for t in own])
        each, counts = np.unique(np.stack([token, row.astype(np.uint64)]), axis=1, return_counts=True)
        token, row = each[0], each[1].astype(np.int64)
        weight = mix(page[row] + counts.astype(np.uint64)) >> np.uint64(24)
        hosts = host[row]
        order = np.lexsort((token, hosts))
        token, hosts, weight = token[order], hosts[order], weight[order]
        new = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (hosts[1:] != hosts[:-1])])[: len(token)])
        sums = np.add.reduceat(weight, new) if len(new) else weight
        n = np.diff(np.append(new, len(token)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts[new].view(np.int64)), pa.array(token[new].view(np.int64)), pa.array(n), pa.array((sums & np.uint64(2**62 - 1)).astype(np.int64))],
            ["host", "token", "pages", "vector"],
        )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, token) of every host's template, from pages with ``host``, ``page`` and ``html``.

    ``page`` is the same for equal html; copies of a page count once for each host.
    Tokens are grouped by occurrence vector. A class is valid if it occurs on most pages of its host and
    has several tokens; since a token's hash includes its place, valid classes nest inside each other as
    their elements do.
    """
    # Copies collapse before they move, and only token hashes do.
    distinct = pages.select("host", "page", "html").mapInArrow(_tokens, "host long, page long, tokens binary").dropDuplicates(["host", "page"])
    counted = distinct.select("host", "page", "tokens").mapInArrow(_occurrences, "host long, token long, pages long, vector long")
    tokens = counted.groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector"))
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    frequent = tokens.join(sizes, "host").where(F.col("pages") >= F.greatest(F.lit(LEAST_PAGES), F.col("all_pages") * LEAST_SHARE))
    valid = frequent.groupBy("host", "vector").agg(F.count("*").alias("tokens")).where(F.col("tokens") >= LEAST_TOKENS)
    return frequent.join(valid, ["host", "vector"]).select("host", "token")


def _extractor(template: np.ndarray):
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = set(template.tolist())
        for hosts, pages in batches:
            out = []
            for host, html in zip(hosts.to_pylist(), pages.to_pylist(), strict=True):
                out.append(main_text(html or "", lambda token, host=host: (token ^ host) & 0x7FFFFFFFFFFFFFFF in known))
            yield pa.array(out, pa.string())

    return F.arrow_udf(extract, "string")


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Pages with the main text of their html in a column, one line for each block of text.

    Character references are decoded and white space inside a block is one space. Null and empty pages have
    an empty text. Pages with a null url, or one without a host, share a template. Pages of a host
    with equal html count once towards its template; a host with fewer than ``LEAST_PAGES`` different pages
    has none, so only the names of elements tell its main text. An input column with the name of the new one is replaced.
    """
    keyed = pages.withColumn("_host", F.xxhash64(_host(F.col(url))))
    template = deduce_templates(
        keyed.select(F.col("_host").alias("host"), F.xxhash64(html).alias("page"), F.col(html).alias("html"))
    )
    template = template.select("host", F.expr("(token ^ host) & 9223372036854775807").alias("token")).persist()
    blocks = template.count() // BLOCK_TOKENS + 1
    # Templates reach the tasks in blocks of hosts of about BLOCK_TOKENS tokens.
    out = None
    for block in range(blocks):
        inside = lambda host: F.pmod(F.hash(host), F.lit(blocks)) == block
        tokens = np.array([r.token for r in template.where(inside("host")).select("token").collect()], np.int64)
        own = keyed.where(inside("_host")).withColumn(text, _extractor(tokens)(F.col("_host"), F.coalesce(html, F.lit(""))))
        out = own if out is None else out.unionByName(own)
    template.unpersist()
    return out.drop("_host")
