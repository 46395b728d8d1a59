"""Extract the main text of web pages by the container that most pages of a host agree on.

Each page scores its containers (elements that hold text blocks) by their text outside links, widens the best one
to the whole article around it, and votes for that. A vote names the path of tags and classes, with numbers in classes left out, so that pages of
one template vote alike. Spark counts the votes per host; the second pass reads every page again and takes the
winning path or the page's own best container, whichever holds most of its text. Votes settle near ties.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table, written

#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript svg math iframe object canvas head title textarea select button video audio map".split())
#: Elements around the article rather than in it.
AROUND = frozenset("nav footer menu dialog".split())
#: Elements that are mostly around the article, but on some pages hold it.
MAYBE_AROUND = frozenset("aside form".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role that mark what surrounds an article.
NOISE = frozenset(
    "ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav navbar navigation "
    "newsletter notice outbrain pagination popup promo promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Of these, words that also name subjects; they mark surroundings only where there is little text outside links.
WEAK_NOISE = frozenset("banner related share sharing social".split())
LITTLE = 200
SURE, LIKELY, WEAK = 3, 2, 1
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9:-]*)")
TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
MIN_SHARE = 0.1
NEAR_TIE = 0.9


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters inside links


def _element(name: str, attributes: str) -> tuple[str, int]:
    """The path step of an element, and how surely it belongs to the page's surroundings (0: not at all)."""
    classes, noisy = [], SURE if name in AROUND else LIKELY if name in MAYBE_AROUND else 0
    for key, *values in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        words = "".join(values).lower().split()
        found = NOISE.intersection(part for word in words for part in re.split(r"[^a-z]+", word))
        noisy = max(noisy, (LIKELY if found - WEAK_NOISE else WEAK) if found else 0)
        if key.lower() == "class":
            classes = sorted({re.sub(r"[0-9]+", "", w) for w in words} - {""})
    return ".".join([name, *classes]), noisy


def without_surroundings(found: list[tuple[Block, tuple[int, ...]]], sureness: list[int], titled: set[int]) -> list[Block]:
    """The blocks outside all marked elements, after marks that the page's text speaks against are dropped.

    Each block comes with the numbers of the marked elements around it. A mark is wrong if its element holds most of the
    page's text outside links, and the page's title too or nearly all that isn't marked otherwise: some layouts name
    the sidebar or the comments in a class of the whole page. Weak marks are also wrong on elements with real text.
    """
    inside, linked = [0] * len(sureness), [0] * len(sureness)
    amounts = [len(block.text) - min(block.linked, len(block.text)) for block, _ in found]
    for (block, marks), amount in zip(found, amounts):
        for mark in marks:
            inside[mark] += amount
            linked[mark] += block.linked
    most = {k for k, sure in enumerate(sureness) if sure != SURE and inside[k] and 2 * inside[k] >= sum(amounts)}
    wrong = most & titled | {k for k, sure in enumerate(sureness) if sure == WEAK and inside[k] >= max(LITTLE, linked[k])}
    clear = sum(amount for (_, marks), amount in zip(found, amounts) if wrong.issuperset(marks))
    wrong |= {k for k in most if 5 * clear < inside[k]}
    return [block for block, marks in found if wrong.issuperset(marks)]


def blocks(page: str) -> list[Block]:
    """The text blocks of a page outside its surroundings, in page order, with white space made single."""
    out: list[tuple[Block, tuple[int, ...]]] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]  # name, path, marked elements around
    sureness: list[int] = []
    titled: set[int] = set()
    buffer: list[str] = []
    linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        if buffer:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                out.append((Block(stack[-1][1], text, linked), stack[-1][2]))
            buffer.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        if text:
            buffer.append(text)
            linked += len(text) * in_link

    at, size = 0, len(page)
    last_comment = page.rfind("-->")
    while at < size:
        start = page.find("<", at)
        if start < 0:
            say(page[at:])
            break
        say(page[at:start])
        if page.startswith("<!--", start):
            # An unclosed comment ends at the next tag end, as other declarations do.
            at = page.index("-->", start + 2) + 3 if start + 2 <= last_comment else (page.find(">", start) + 1 or size)
            continue
        name_found = NAME.match(page, start + 1)
        if not name_found:
            if page[start + 1 : start + 2] in ("!", "?", "/"):
                at = page.find(">", start) + 1 or size
            else:
                say("<")
                at = start + 1
            continue
        name = name_found[1].lower()
        tag = TAG_END.match(page, name_found.end())
        at = tag.end() if tag else (page.find(">", start) + 1 or size)
        closing = page[start + 1] == "/"
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                say(" ")
            if name not in SILENT:
                continue
        if name in SILENT:
            if not closing and page[at - 2] != "/":
                end = re.compile(f"</{name}\\s*>", re.I).search(page, at)
                at = end.end() if end else (at if name in ("head", "title") else size)
            continue
        flush()
        in_link = False
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in EMPTY:
            continue
        # A new block ends an open paragraph; a new item ends the item before it.
        while stack[-1][0] == "p" or stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        step, noisy = _element(name, page[name_found.end() : at - 1])
        inside = any(n in ("article", "main") for n, _, _ in stack)
        noisy = SURE if name == "header" and not inside else 0 if name in ("html", "body", "article", "main") else noisy
        marks = stack[-1][2]
        if noisy:
            marks += (len(sureness),)
            sureness.append(noisy)
        if name == "h1":
            titled.update(marks)
        stack.append((name, f"{stack[-1][1]}/{step}", marks))
    flush()
    return without_surroundings(out, sureness, titled)


LEAF = re.compile(r"/(?:p|h[1-6]|li|ul|ol|dl|dt|dd|td|th|tr|tbody|thead|table|blockquote|pre|figure|figcaption)(?:\.[^/]*)?$")


STORY = re.compile(r"/(?:article|main)(?:\.[^/]*)?(?=/|$)")


def under(found: list[Block], path: str) -> list[Block]:
    return [b for b in found if b.path == path or b.path.startswith(path + "/")]


def widen(found: list[Block], path: str) -> str:
    """The nearest article or main element around ``path``, then outwards while that adds text that isn't mostly links.

    It goes no further out than the outermost article or main around ``path``, and takes in no other article.
    """
    around = [path[: m.end()] for m in STORY.finditer(path)]
    wide = outer = around[-1] if around else path
    while outer != (around[0] if around else ""):
        outer = outer.rpartition("/")[0]
        inside = set(under(found, wide))
        added = [b for b in under(found, outer) if b not in inside]
        if any(STORY.search(b.path, len(outer)) for b in added) or added and 2 * sum(b.linked for b in added) >= sum(len(b.text) for b in added):
            break
        if added:
            wide = outer
    return wide


def best_container(found: list[Block]) -> str | None:
    """Path of the article around the container with the most text outside links.

    Half a block's score goes to the next container out.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        path, score = block.path, float(max(0, len(block.text) - 2 * block.linked))
        while (shorter := LEAF.sub("", path)) != path:
            path = shorter
        scores[path] += score
        if path.rpartition("/")[0]:
            scores[path.rpartition("/")[0]] += score / 2
    return widen(found, max(scores, key=lambda p: (scores[p], p))) if scores else None


def main_text(page: str, paths: list[str]) -> str:
    """The blocks under that of ``paths`` or the page's own best container which has the most text outside links.

    The first one within ``NEAR_TIE`` of the most is taken. A path around the own container counts no more than it.
    """
    found = blocks(page)
    own = best_container(found)
    if own is None:
        return ""
    chosen = {path: inside for path in [*paths, own] if (inside := under(found, path))}
    amounts = {path: sum(max(0, len(b.text) - b.linked) for b in inside) for path, inside in chosen.items()}
    amounts |= {path: amounts[own] for path in amounts if own.startswith(path + "/")}
    most = max(amounts.values())
    return "\n".join(b.text for b in chosen[next(p for p, n in amounts.items() if n >= NEAR_TIE * most)])


def _host() -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, paths): the paths with at least ``min_share`` of the host's votes, most votes first."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(blocks(page)) if page else None for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string())], ["host", "path"])

    votes = pages.select(_host().alias("host"), "html").mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    votes = written(votes, "host-votes")
    winners = votes.join(votes.groupBy("host").agg(F.sum("count").alias("all")), "host").where(F.col("count") >= min_share * F.col("all"))
    ranked = winners.groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), "path"))).alias("w"))
    return written(ranked.select("host", F.col("w.path").alias("paths")), "host-paths")


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, or one without text outside its surroundings, gives an empty text. Pages without a
    readable url form one host. Repeated rows stay; columns other than page_id, url and html are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", _host().alias("host")).join(host_paths(pages), "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", paths or []) for page, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.select("page_id", "url", "html", "paths").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(table(spark, data_dir, "pages"))
