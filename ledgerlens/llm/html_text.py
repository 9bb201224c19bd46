"""Main text of web pages, by a site style tree.

The pages of one host share a layout.  Merging their document trees shows, for
every branch, on how many different pages it stands and how varied its text is: menus,
notices and adverts repeat, articles do not.  A branch whose texts have low entropy over
the pages of its host is noise there and is removed from each page.

Some branches tell by tag or by class that they are noise.  Those are removed from every page,
which also serves hosts with too few pages to compare.  Standing in an article only speaks for a
branch: it has to repeat more to be noise, as teasers are marked as articles too, and notices stand in them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import text_bytes
from ledgerlens.llm.tables import stored

#: Tags whose content is never shown or never part of an article.
NOISE_TAGS = frozenset("head script style noscript template svg iframe object canvas nav aside footer form "
                       "button select textarea dialog menu".split())
#: Tags whose content is plain characters up to their end tag.
RAW_TAGS = frozenset("script style textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that stand inside a line; every other tag begins and ends a block.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                        "s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that name page furniture.
NOISE_NAMES = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner notice notices cookie "
                        "cookies consent popup modal overlay newsletter subscribe sidebar menu nav navbar navigation "
                        "breadcrumb breadcrumbs pagination comment comments respond disqus share sharing social "
                        "related recommended footer masthead toolbar widget search login signup complementary "
                        "contentinfo".split())
#: First or last words of names that tell a state, not a part of the page.
STATE_WORDS = frozenset("has with no open closed enabled disabled".split())
CONTENT_TAGS = frozenset(("article", "main"))

#: A branch is judged where its host has this many pages with it.
LEAST_PAGES = 4
#: Entropy of a branch's texts, from 0 (always the same) to 1 (always another).
LEAST_ENTROPY, LEAST_ENTROPY_IN_ARTICLES = 0.3, 0.1

_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
                     r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


def _is_noise(tag: str, attributes: str) -> bool:
    if tag in NOISE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        # The outer words say what a thing is: left-sidebar, comment-list.  Names like has-sidebar or comments-open
        # only tell the state of what they stand on.
        words = re.findall(r"[a-z]+", name)
        if words and words[0] not in STATE_WORDS and words[-1] not in STATE_WORDS:
            if words[0] in NOISE_NAMES or words[-1] in NOISE_NAMES:
                return True
    return False


def blocks(page: str) -> Iterator[tuple[str, bool, str]]:
    """The blocks of text of a page in order: branch, whether it is in an article, text.

    A branch is the way from the root to the block: tags with their attributes' names.
    Blocks of branches that tell by themselves that they are noise are left out.
    """
    stack: list[tuple[str, str, bool, bool]] = []  # tag, branch, noise, in an article
    noise, inside, branch, parts, at = False, False, "", [], 0

    def block() -> Iterator[tuple[str, bool, str]]:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield branch, inside, text

    while at < len(page):
        found = _TOKENS.search(page, at)
        if not noise:
            parts.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag in VOID_TAGS:
            if tag not in INLINE_TAGS:
                yield from block()
            continue
        if tag not in INLINE_TAGS:
            yield from block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                continue
            del stack[depth:]
        else:
            if tag == "p" or tag == "li":  # closed by the next one
                depth = next((i for i in range(len(stack) - 1, -1, -1)
                              if stack[i][0] == tag or stack[i][0] in ("ul", "ol", "div", "td")), None)
                if depth is not None and stack[depth][0] == tag:
                    del stack[depth:]
            up = stack[-1] if stack else ("", "", False, False)
            name = tag if tag in INLINE_TAGS else f"{up[1]}/{tag}" + "".join(
                "." + "".join(m) for m in _NAMES.findall(attributes or ""))
            stack.append((tag, up[1] if tag in INLINE_TAGS else name,
                          up[2] or _is_noise(tag, attributes) or tag == "header" and not up[3],
                          up[3] or tag in CONTENT_TAGS))
            if tag in RAW_TAGS:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.start() if end else len(page)
        _, branch, noise, inside = stack[-1] if stack else ("", "", False, False)
    yield from block()


def _branch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which text each branch of each page has.  Pages with the same blocks are one page."""
    for batch in batches:
        rows = set()
        for host, page in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            own: dict[tuple[str, bool], hashlib.blake2b] = {}
            whole = hashlib.blake2b(digest_size=16)
            for branch, inside, text in blocks(page.decode()):
                own.setdefault((branch, inside), hashlib.blake2b(digest_size=16)).update(text.encode() + b"\n")
                whole.update(f"{branch}\n{text}\n".encode())
            rows.update((host, whole.digest(), *place, texts.digest()) for place, texts in own.items())
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.string(), pa.bool_(), pa.binary()))],
            names=["host", "page", "branch", "inside", "texts"])


def noisy_branches(pages: DataFrame) -> DataFrame:
    """Branches of each host whose texts hardly vary: host and the list ``branches``."""
    texts = (pages.mapInArrow(_branch_texts, "host string, page binary, branch string, inside boolean, texts binary")
             .distinct().groupBy("host", "branch", "inside", "texts").agg(F.count("*").alias("n")))
    # Entropy of the shares n / m is log m - sum(n log n) / m; log m is its most.
    tree = (texts.groupBy("host", "branch", "inside")
            .agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s")))
    importance = 1 - F.col("s") / (F.col("m") * F.log("m"))
    least = F.when(F.col("inside"), LEAST_ENTROPY_IN_ARTICLES).otherwise(LEAST_ENTROPY)
    return (tree.where(F.col("m") >= LEAST_PAGES).where(importance < least)
            .groupBy("host").agg(F.collect_list("branch").alias("branches")))


def _extract(at_html: int, at_branches: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, noisy in zip(text_bytes(batch.column(at_html)), batch.column(at_branches).to_pylist()):
                noisy = set(noisy or ())
                texts.append("\n".join(text for branch, _, text in blocks(page.decode()) if branch not in noisy))
            kept = [i for i in range(batch.num_columns) if i != at_branches]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(texts, pa.string())],
                                             names=[*(batch.schema.names[i] for i in kept), "text"])
    return extract


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (url, html) with its main text in ``text``, one line per block.

    The main text is what the host's style tree leaves; a branch on too few pages to judge stays.  White space inside a block is one space.  A NULL or empty html and a
    page of noise alone give the empty string.  A NULL url or one without a host belongs to one nameless host.
    Copies of a page count once in the tree, and each gets its text.  A column named text is replaced.
    """
    base = pages.drop("text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    noisy = stored(noisy_branches(base.select(host.alias("host"), "html")), "style-tree")
    joined = (base.join(noisy.withColumnRenamed("host", "_host"), host == F.col("_host"), "left")
              .drop("_host").withColumnRenamed("branches", "_branches"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields), "text string"])
    return joined.mapInArrow(_extract(joined.columns.index("html"), joined.columns.index("_branches")), schema)


def text_report(pages: DataFrame) -> DataFrame:
    """Main text and its length in characters for each page."""
    return (extract_text(pages.select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
