"""Main text of web pages by line-block distribution.

Markup is stripped so that each block becomes a line, and what is known not to
be article text leaves empty lines behind.  The text lengths of neighbouring
lines are summed in a sliding window: article text shows as a surge of these
sums, and a dive ends it.  The lines between the first surge and the last dive
are the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rookery.sources.tables import read_table

WINDOW = 3
# Of the highest sum, what a surge must reach where no element marks the article.  A line counts there as
# PARAGRAPH characters at most, so that no long one hides the others.
SURGE, PARAGRAPH = 0.2, 250
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = set("address article blockquote body br center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
             "hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
NEVER_TEXT = set("head script style template title".split())
# Elements beside the article, and words of class, id or role that name such parts.
BESIDE = set("aside button canvas dialog footer form iframe input label menu nav noscript object option select svg textarea".split())
BESIDE_NAMES = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
                   "contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice "
                   "pagination popup promo recommended related replies search share sidebar signup social sponsor sponsored "
                   "subscribe toolbar widget".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words that go with them in names such as "share-buttons"; a name with any other word may be a topic.
PLACE_WORDS = set("area bar block bottom box btn button buttons col column container content feed form frame group header icons inner "
                  "item items left link links list main mobile outer panel post posts right row section site slot small stories sticky "
                  "text top unit wrap wrapper".split())
# Elements with an optional end tag, and what ends them by opening beside them.
_CELLS, _ROWS = set("td th".split()), set("tr tbody tfoot thead".split())
ENDED_BY = {"p": (BLOCKS | set("aside dialog footer form header menu nav".split())) - _CELLS - _ROWS - {"br"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
            **{t: _CELLS | _ROWS for t in _CELLS}, **{t: _ROWS for t in _ROWS}}
# Elements whose own parts don't end those around them.
HOLDERS = set("dl menu ol select table ul".split())
_NAMES = re.compile(r"[a-z]+")


def names_part_beside(names: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    words = [set(_NAMES.findall(name)) for name in names.lower().split()]
    return any(w & BESIDE_NAMES and w <= BESIDE_NAMES | PLACE_WORDS for w in words)


def end_implied(elements: list[str], tag: str) -> None:
    """Drops those of the open ``elements`` that end because ``tag`` opens."""
    ended = len(elements)
    for i in range(len(elements) - 1, -1, -1):
        if tag in ENDED_BY.get(elements[i], ()):
            ended = i
        if elements[i] in HOLDERS:
            break
    del elements[ended:]


class _Lines(HTMLParser):
    """The page's blocks as lines: text, characters outside links or in a heading, and whether it lies in an article element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.plain = self.links = self.articles = 0
        self.heading = False
        self.skipped: list[str] = []  # the open elements from one beside the article on
        self.open: Counter[str] = Counter()  # those around them

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.plain, self.articles > 0))
        self.parts, self.plain = [], 0

    def beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_TEXT or tag in BESIDE or tag == "header" and not self.articles:
            return True
        named = dict(attrs)
        names = " ".join(named.get(a) or "" for a in ("class", "id", "role"))
        return ("hidden" in named or named.get("aria-hidden") == "true" or tag not in ("html", "body", "article", "main")
                and names_part_beside(names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        opens_article = tag in ("article", "main")
        if self.skipped:
            end_implied(self.skipped, tag)
            if opens_article or tag == "body":  # these end a part that was never closed
                self.skipped = []
            if self.skipped:
                if tag not in VOID:
                    self.skipped.append(tag)
                return
        if tag not in VOID and self.beside(tag, attrs):
            self.end_line()
            self.lines += [("", 0, False)] * WINDOW
            self.skipped = [tag]
            return
        self.open[tag] += tag not in VOID
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in HEADINGS
        self.articles += opens_article
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if tag in ENDED_BY or not self.open[tag]:
                return
            self.skipped = []  # the end of an element around it
        self.open[tag] = max(0, self.open[tag] - 1)
        if tag in BLOCKS:
            self.end_line()
            self.heading = False
        if tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.heading or not self.links:
                self.plain += len(data)


def surges(lengths: list[int], least: float) -> list[tuple[int, int]]:
    """Runs of lines whose window sums (the line and its neighbours) are above ``least``, without empty ends."""
    half, runs, start = WINDOW // 2, [], None
    for i in range(len(lengths) + 1):
        high = i < len(lengths) and sum(lengths[max(0, i - half):i + half + 1]) > least
        if high and start is None:
            start = i
        elif not high and start is not None:
            a, b = start, i
            while a < b and not lengths[a]:
                a += 1
            while b > a and not lengths[b - 1]:
                b -= 1
            runs.append((a, b))
            start = None
    return runs


def main_text(html: str | None) -> str:
    """The article's blocks joined by newlines, character references decoded, white space in a block made one space.

    Null, empty and text-free pages give the empty string.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if any(inside and text for text, _, inside in lines):
        # All text in the article counts, links too, and any of it is a surge.
        lengths = [len(text) if inside else 0 for text, _, inside in lines]
        return "\n".join(lines[i][0] for a, b in surges(lengths, 0) for i in range(a, b) if lengths[i])
    lengths = [plain for _, plain, _ in lines]
    bounded = [min(n, PARAGRAPH) for n in lengths]
    sums = [sum(bounded[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(lines))]
    # A surge lasts until nothing but links or gaps is near, so short lines at its ends stay.
    runs = [(a, b) for a, b in surges(lengths, 0) if max(sums[a:b]) > SURGE * max(sums)]
    # Lines between surges belong to the text, such as a list of links in its midst.
    return "\n".join(text for text, _, _ in lines[runs[0][0]:runs[-1][1]] if text) if runs else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Needs page_id, url and html; other columns are left out.  A null html has
    the empty text; repeated rows give a row each.  Each page is read whole by
    the task that scans it; nothing is shuffled.
    """
    text = F.arrow_udf(lambda html: pa.array([main_text(h.as_py()) for h in html], pa.string()), StringType())
    return (pages.select("page_id", "url", text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all crawled pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
