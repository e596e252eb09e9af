"""Main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks on their own: parts that the markup names as
menus, notices and the like, and blocks full of links, are boilerplate; long
blocks with many stop words are text.  Class and id names that call most of the
page's running text boilerplate are names of wrappers around it and don't count.  The second pass gives the remaining,
mostly short blocks the label of the nearest decided block in the same part
of the page.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sentivol import runtime
from sentivol.sources.tables import table_path

#: The most frequent words of each language.
STOP_WORDS = frozenset((
    "a and are as at be but by for from has have he in is it not of on or she that the they this to was were which with "
    "aber als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von war wie zu "
    "au aux avec ce dans de des du elle en est et il la le les mais ne par pas plus pour que qui se son sur un une "
    "al como con del el ella en es esta la las lo los no para pero por que se su sus un una y").split())
LONG_CHARS, STOP_SHARE, LINK_SHARE = 140, 0.2, 0.5
#: Share of link text from which a block with several links is a menu, also inside an article.
MENU_SHARE = 0.8

_BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead title tr ul").split())
_SKIPPED = frozenset("script style template noscript iframe svg math object select textarea button head title".split())
#: Elements that may lie in a page's head; any other one ends it.
_IN_HEAD = frozenset("script style template noscript title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSED_BY_BLOCK = _HEADINGS | {"p"}
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_BOILERPLATE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
_COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond responses".split())
_BOILERPLATE_NAMES = frozenset((
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promoted promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar widget").split()) | _COMMENT_NAMES
#: Parts with these names often hold more running text than a short article does.
_WORDY_NAMES = _COMMENT_NAMES | {"consent", "cookie", "cookies", "gdpr"}
_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    region: int           # the article or main part it lies in, 0 outside
    boilerplate: bool     # named so by the markup
    tag: str = ""
    names: tuple[str, ...] = ()    # classes and ids that alone make it boilerplate
    parts: list[str] = field(default_factory=list)
    n_links: int = 0
    link_chars: int = 0
    text: str = ""
    good: bool | None = None


class _Blocks(HTMLParser):
    """Splits a page into blocks of text and notes the part of the page that each lies in."""

    def __init__(self, wrappers: frozenset[str] = frozenset()):
        """``wrappers``: classes and ids that say nothing about what they hold."""
        super().__init__(convert_charrefs=True)
        self.wrappers = sorted(wrappers, key=len, reverse=True)
        self.blocks: list[Block] = []
        # tag, boilerplate, skipped, region, and the names of a part that is boilerplate by its names alone
        self.open: list[tuple[str, bool, bool, int, tuple[str, ...]]] = []
        self.open_tags = Counter()
        self.links = self.regions = 0
        self.start_block()

    def state(self) -> tuple[bool, bool, int, tuple[str, ...]]:
        return self.open[-1][1:] if self.open else (False, False, 0, ())

    def start_block(self) -> None:
        boilerplate, _, region, names = self.state()
        self.blocks.append(Block(region, boilerplate, self.open[-1][0] if self.open else "", names))

    def close_from(self, at: int) -> None:
        """Close the open parts from place ``at`` on."""
        self.open_tags.subtract(part[0] for part in self.open[at:])
        del self.open[at:]

    def telling_words(self, name: str) -> set[str]:
        """Words of a class or id, without a wrapper's name that it starts with."""
        for wrapper in self.wrappers:
            if name == wrapper or name.startswith((wrapper + "-", wrapper + "_")):
                name = name[len(wrapper):]
                break
        return set(_NAME.findall(name))

    def leave_head(self, tag: str) -> None:
        """Close a head that the page leaves open before ``tag``."""
        if not self.open_tags["head"]:
            return
        if tag == "body":
            at = next((k for k, part in enumerate(self.open) if part[0] == "head"), None)
        else:
            at = len(self.open) - 1 if self.open and self.open[-1][0] == "head" and tag not in _IN_HEAD else None
        if at is not None:
            self.close_from(at)
            self.start_block()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID:
            return
        self.leave_head(tag)
        if tag == "a":
            self.blocks[-1].n_links += 1
        if tag in _BLOCKS:
            while self.open and self.open[-1][0] in _CLOSED_BY_BLOCK:
                self.close_from(-1)
            self.links = 0
        boilerplate, skipped, region, marks = self.state()
        by_names = bool(marks) or not boilerplate
        values = {k: (v or "").lower() for k, v in attrs}
        given = values.get("class", "") + " " + values.get("id", "")
        names = set(_NAME.findall(given))
        if self.wrappers and names:
            names = set().union(*map(self.telling_words, given.split()))
        if tag in ("article", "main") or values.get("role") == "main" or values.get("itemprop") == "articlebody":
            named = any(self.open_tags[t] for t in ("nav", "aside", "footer"))
            if not region and not named and not names & _COMMENT_NAMES:
                self.regions += 1
                region, boilerplate, by_names, marks = self.regions, False, True, ()
            telling = names & _COMMENT_NAMES
        elif tag not in ("html", "body"):
            telling = (names - {"header"} if region else names) & _BOILERPLATE_NAMES
            if tag in _BOILERPLATE_TAGS or tag == "header" and not region or values.get("role") in _BOILERPLATE_ROLES:
                boilerplate, by_names = True, False
        else:
            telling = set()
        boilerplate = boilerplate or bool(telling)
        if not by_names:
            marks = ()
        elif telling:
            marks += tuple(name for name in given.split() if name not in marks and self.telling_words(name) & telling)
        hidden = "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")
        if tag in _BLOCKS or tag in _SKIPPED or (boilerplate, marks) != self.state()[::3] or hidden:
            self.open.append((tag, boilerplate, skipped or tag in _SKIPPED or hidden, region, marks))
            self.open_tags[tag] += 1
            self.start_block()

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.open_tags[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self.close_from(at)
            self.start_block()
        elif tag in _BLOCKS:
            self.start_block()

    def handle_data(self, data):
        if data.strip():
            self.leave_head("")
        if not self.state()[1]:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].link_chars += len(data.strip())


def _has_stop_words(text: str) -> bool:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) > 0


def _wrappers(blocks: list[Block]) -> frozenset[str]:
    """Classes and ids that would make most of the page's running text boilerplate.

    Those that are nothing but names of boilerplate, and those of parts that often hold much text, are
    wrappers only if the page's main heading lies inside as well.
    """
    if sum(len(b.text) for b in blocks if b.names) < LONG_CHARS:
        return frozenset()
    total, held, titled = 0, Counter(), set()
    for block in blocks:
        if block.tag == "h1":
            titled.update(block.names)
        if ((block.names or not block.boilerplate) and block.link_chars <= LINK_SHARE * len(block.text)
                and _has_stop_words(block.text)):
            total += len(block.text)
            held.update(dict.fromkeys(block.names, len(block.text)))
    ambiguous = lambda words: words <= _BOILERPLATE_NAMES or words & _WORDY_NAMES
    return frozenset(name for name, chars in held.items() if chars >= LONG_CHARS and 2 * chars > total
                     and (name in titled or not ambiguous(set(_NAME.findall(name)))))


def _decide(block: Block) -> None:
    """First pass: a label for the blocks that speak for themselves."""
    if block.boilerplate:
        block.good = False
    elif block.n_links > 1 and block.link_chars > MENU_SHARE * len(block.text) and block.tag not in _HEADINGS:
        block.good = False
    elif block.link_chars > LINK_SHARE * len(block.text) and (block.tag == "li" or not block.region):
        block.good = False
    elif len(block.text) >= LONG_CHARS and _has_stop_words(block.text):
        block.good = True


def _inherit(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided neighbour.

    Between text and boilerplate at the same distance, a heading goes with what follows it and
    any other block with the text, whose short first or last paragraph it may be.  In a part marked as article or main, and on
    a page without any long text, undecided blocks are text.
    """
    decided = [at for at, block in enumerate(blocks) if block.good is not None]
    labels = [blocks[at].good for at in decided]
    for at, block in enumerate(blocks):
        if block.good is not None:
            continue
        if block.region or not any(labels):
            block.good = True
            continue
        k = bisect(decided, at)
        before = at - decided[k - 1] if k else len(blocks)
        after = decided[k] - at if k < len(decided) else len(blocks)
        if before == after:
            block.good = labels[k] or (labels[k - 1] and block.tag not in _HEADINGS)
        else:
            block.good = labels[k - 1] if before < after else labels[k]


def _text_blocks(html: str, wrappers: frozenset[str] = frozenset()) -> list[Block]:
    parser = _Blocks(wrappers)
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in parser.blocks if block.text]


def main_text(html: str | None) -> str:
    """The article of a page: its text blocks in page order, one per line."""
    blocks = _text_blocks(html or "")
    wrappers = _wrappers(blocks)
    if wrappers:
        blocks = _text_blocks(html, wrappers)
    for block in blocks:
        _decide(block)
    inside = sum(len(b.text) for b in blocks if b.region and b.good is not False)
    outside = sum(len(b.text) for b in blocks if not b.region and b.good)
    if inside and inside >= outside:    # the page marks its article, so the rest isn't part of it
        blocks = [b for b in blocks if b.region]
    _inherit(blocks)
    return "\n".join(b.text for b in blocks if b.good)


@F.arrow_udf(StringType())
def extract_main_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of each page; null and empty pages, and those without an article, give an empty text."""
    for batch in pages:
        yield pa.array([main_text(html) for html in batch.to_pylist()], pa.string())


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length in characters of every landed page."""
    runtime.ship_package(spark)
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
