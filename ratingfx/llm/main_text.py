"""The main text of web pages by composite text density.

For every element of a page, text density is its number of characters per
tag, lowered by the share of them that are links. An article is where dense
elements lie side by side: the element whose children's densities have the
largest sum is its core. The least density on the way from the core up to the
body (or to the article element around it) is the threshold that the core's
neighbours must reach to belong to the text as well. Elements that the markup
itself declares as navigation, advertising, comments and the like are left out
beforehand, and so are forms and elements with such a class or id. But classes
and ids are free words, and some sites wrap a page in a form, so neither counts
against an element that holds most of the page's unlinked text."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.words import in_blocks

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?/][^<>]*+>",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
       "script style title textarea noscript template iframe svg annotation annotation-xml".split()}
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# An element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
FURNITURE = set("nav footer aside button select option dialog menu head canvas object audio video fieldset".split())
# These belong to the text inside an article.
FURNITURE_OUTSIDE = {"header", "label"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor\w*|promo\w*|banners?|cookies?|"
    r"consent|gdpr|notices?|notification\w*|popup|modal|overlay|newsletter|subscribe|subscription|signup|"
    r"login|paywall|sidebars?|side|widgets?|nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|"
    r"toolbar|topbar|masthead|footer|comments?|comment-?list|respond|replies|disqus|discussion|share|sharing|"
    r"social|related|recommend\w*|teasers?|trending|popular|skip-?link|copyright|legal)(?:[\s_-]|\d|$)", re.I)
# Names that tell what a post is about, not what the element is.
TOPICS = re.compile(r"(?<!\S)(?:category|tag)-\S+", re.I)
# Comments can be longer than the article.
COMMENTS = re.compile(r"(?<!\S)(?:comments?|comment-?list|respond|replies|disqus\w*|discussion)(?!\S)", re.I)


class Page:
    """The elements of a page in page order, with their parents, and its text
    as (element, block, text)."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.skipped = ["html"], [-1], [False]
        self.doubtful: list[int] = []
        self.texts: list[tuple[int, int, str]] = []
        self.open_tags = Counter()
        open_, block, at = [0], 0, 0
        while True:
            found = TOKEN.search(source, at)
            text = source[at:found.start() if found else len(source)]
            if text and not self.skipped[open_[-1]]:
                self.texts.append((open_[-1], block, text))
            if not found:
                self._skip_doubtful()
                return
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if tag in BLOCKS or tag == "title":
                block += 1
            if found[1]:
                self._close(open_, tag)
                continue
            if tag == "br":
                self.texts.append((open_[-1], block, " "))
            if tag in RAW:
                end = RAW[tag].search(source, at)
                at = end.end() if end else len(source)
            elif tag not in VOID:
                self._open(open_, tag, found[3])

    def _open(self, open_: list[int], tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close(open_, "p", within=BLOCKS - {"p"})
        for other in ENDS.get(tag, ()):
            self._close(open_, other, within={"ul", "ol", "dl", "table", "select"})
        parent = open_[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.skipped.append(self.skipped[parent] or self._is_furniture(open_, tag, attributes))
        open_.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def _close(self, open_: list[int], tag: str, within: set[str] = frozenset()) -> None:
        """Closes the innermost open ``tag`` and all inside it, if it is
        inside the innermost element of ``within``."""
        if not self.open_tags[tag]:
            return
        for depth in range(len(open_) - 1, 0, -1):
            if self.tags[open_[depth]] == tag:
                self.open_tags.subtract(self.tags[i] for i in open_[depth:])
                del open_[depth:]
                return
            if self.tags[open_[depth]] in within:
                return

    def _skip_doubtful(self) -> None:
        """Leaves out forms and elements with names of furniture, but for those
        that hold most of the unlinked text."""
        if not self.doubtful:
            return
        n = len(self.tags)
        sizes, linked = [0] * n, [False] * n
        for i in range(n):
            linked[i] = self.tags[i] == "a" or i > 0 and linked[self.parents[i]]
        for i, _, text in self.texts:
            sizes[i] += 0 if linked[i] else len(text.strip())
        # Beside a marked article, however short, text without any element is a notice.
        bare = list(sizes) if {"article", "main"} & set(self.tags) else [0] * n
        for i in range(n - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        for i in self.doubtful:
            self.skipped[i] = self.skipped[i] or 2 * (sizes[i] - bare[i]) <= sizes[0]
        for i in range(1, n):
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]]
        self.texts = [t for t in self.texts if not self.skipped[t[0]]]

    def _is_furniture(self, open_: list[int], tag: str, attributes: str) -> bool:
        if tag in FURNITURE:
            return True
        if tag == "form":
            # Some sites wrap the whole page in one.
            self.doubtful.append(len(self.tags) - 1)
        if tag in FURNITURE_OUTSIDE:
            return not any(self.tags[i] in ("article", "main") for i in open_)
        if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes:
            return False
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
                return True
            if name == "style" and NOT_SHOWN.search(value) or name == "role" and value.lower() in FURNITURE_ROLES:
                return True
            if name in ("class", "id") and tag not in HEADINGS:
                if COMMENTS.search(value):
                    return True
                if FURNITURE_NAMES.search(TOPICS.sub("", value)):
                    self.doubtful.append(len(self.tags) - 1)
        return False


def densities(page: Page) -> tuple[list[float], list[float]]:
    """Composite text density of every element, and the sum of its children's."""
    n = len(page.tags)
    chars, links = [0] * n, [0] * n
    tags, link_tags = [1] * n, [int(t == "a") for t in page.tags]
    inside = [False] * n
    for i in range(n):
        inside[i] = page.tags[i] == "a" or i > 0 and inside[page.parents[i]]
    for i, _, text in page.texts:
        size = len(text.strip())
        chars[i] += size
        links[i] += size if inside[i] else 0
    for i in range(n - 1, 0, -1):
        if not page.skipped[i]:
            for counts in (chars, links, tags, link_tags):
                counts[page.parents[i]] += counts[i]
    density, sums = [0.0] * n, [0.0] * n
    share = links[0] / max(1, chars[0])
    for i in range(n - 1, -1, -1):
        if chars[i] and not page.skipped[i]:
            base = math.log(chars[i] / max(1, chars[i] - links[i]) * links[i] + share * chars[i] + math.e)
            ratio = chars[i] / max(1, links[i]) * tags[i] / max(1, link_tags[i])
            density[i] = chars[i] / tags[i] * math.log(max(1.0, ratio)) / math.log(base + math.e - 1)
        if i:
            sums[page.parents[i]] += density[i]
    return density, sums


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line
    between them. Empty if the page is null, empty or has no text."""
    page = Page(source or "")
    density, sums = densities(page)
    core = max(range(len(sums)), key=lambda i: (max(sums[i], density[i] if not sums[i] else 0), -i))
    path = [core]
    while path[-1] and page.tags[path[-1]] not in ("article", "main", "body"):
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    whole = page.tags[path[-1]] in ("article", "main")
    on_path = set(path)
    kept = [False] * len(sums)
    for i in range(len(sums)):
        parent = page.parents[i]
        kept[i] = i in on_path or parent >= 0 and kept[parent] and (
            parent == core or parent not in on_path or whole or density[i] >= threshold)
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if kept[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches, "html"):
        texts = [main_text(source) for source in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array(np.array([len(t) for t in texts], np.int64))], ["page_id", "url", "text", "n_chars"])


def extracted_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (characters of the text).
    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null html gives an empty text; repeated rows are each extracted."""
    few_rows_together(pages)
    return pages.selectExpr("cast(page_id as long) as page_id", "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extracted_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
