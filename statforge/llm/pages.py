"""Extract the main text of web pages as their best-scoring stretch.

A page is a row of words and tags.  Words score positive and tags negative; the
stretch with the largest sum, found in one scan, is the main text.  The scores are
log-likelihood ratios learned from pages that mark their main text themselves
(by an ``article`` or ``main`` element).  Elements that never are main text, such
as menus, forms, adverts and reader comments, are left out beforehand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.tables import in_short_batches
from statforge.session import read_table

# About so many pages, drawn by a hash of their content, are read to learn the scores.
LABELLED_PAGES = 5000

# Elements that HTML keeps for other things than a page's main text.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "canvas", "object", "audio", "video", "dialog", "menu"}
# Elements whose content is no markup and ends at their own end tag.
RAW = "script|style|textarea|title|noscript|iframe|xmp"
# Words in class names, ids and roles that mark menus, notices, adverts, comments and the like, and words that may stand beside them.
ASIDE_WORD = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promotion|recommended|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)"
)
BESIDE = r"(?:site|area|list|section)"
ASIDE_NAME = re.compile(rf"(?:{BESIDE}[_-]+)*{ASIDE_WORD}(?:[_-]+(?:{ASIDE_WORD}|{BESIDE}))*", re.IGNORECASE)
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACES = {"br", "td", "th", "option", "img", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
# Elements that end where others start, unless one of the limits stands between them.
LIMITS = {"table", "caption", "td", "th", "button", "object", "template"}
PARAGRAPH = ({"p"}, LIMITS)
SECTIONS = LIMITS | {"ul", "ol", "menu", "dl", "section", "article", "main", "aside", "nav", "blockquote", "form"}
ENDED_BY = {tag: [PARAGRAPH] for tag in (BLOCKS | {"aside", "dialog", "footer", "form", "menu", "nav"}) - {"body", "caption", "html", "tbody", "tfoot", "thead", "tr"}} | {
    "li": [({"li"}, SECTIONS), PARAGRAPH],
    "dt": [({"dt", "dd"}, SECTIONS), PARAGRAPH],
    "dd": [({"dt", "dd"}, SECTIONS), PARAGRAPH],
}
SPACE = re.compile(r"\s+")


def _set_apart(tag: str, attributes: str, within: bool) -> bool:
    if tag in ASIDE or tag == "header" and not within:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            if any(ASIDE_NAME.fullmatch(word) for word in value.split()):
                return True
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
    return False


def _end_before(open_tags: list[tuple], tag: str) -> None:
    """Close the elements that HTML ends where ``tag`` starts."""
    for ended, limits in ENDED_BY.get(tag, ()):
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in ended:
                del open_tags[i:]
                break
            if open_tags[i][0] in limits:
                break


def _end(open_tags: list[tuple], tag: str) -> None:
    at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
    if at is not None:
        del open_tags[at:]


def _around_main_text(html: str) -> set[int]:
    """Where the elements start that contain the page's first ``main`` or first ``article``."""
    wanted = {tag for tag in ("main", "article") if re.search(f"<{tag}\\b", html, re.IGNORECASE)}
    open_tags: list[tuple[str, int]] = []
    around: set[int] = set()
    for m in TOKEN.finditer(html) if wanted else ():
        tag = (m[3] or "").lower()
        if m[2]:
            _end(open_tags, tag)
        elif tag:
            _end_before(open_tags, tag)
            if tag in wanted:
                around.update(start for _, start in open_tags)
                wanted.remove(tag)
                if not wanted:
                    break
            if tag not in VOID and not m[4].endswith("/"):
                open_tags.append((tag, m.start()))
    return around


def tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """The page as (tag, text, marked): a tag with an empty text, or a text with an empty tag.

    ``marked`` tells whether the page itself marks the place as main text.  What is set apart is left out.
    """
    open_tags: list[tuple[str, bool, bool]] = []
    around = _around_main_text(html)
    end = 0

    def state() -> tuple[bool, bool]:
        return open_tags[-1][1:] if open_tags else (False, False)

    for m in TOKEN.finditer(html):
        apart, marked = state()
        if m.start() > end and not apart:
            yield "", html[end : m.start()], marked
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            _end(open_tags, tag)
            apart = apart and state()[0]
            if not apart:
                yield tag, "", marked and state()[1]
        else:
            _end_before(open_tags, tag)
            apart, marked = state()
            apart = apart or m.start() not in around and _set_apart(tag, m[4], marked)
            if not apart:
                yield tag, "", marked
            if tag not in VOID and not m[4].endswith("/"):
                open_tags.append((tag, apart, marked or tag in ("article", "main")))
    if end < len(html) and not state()[0]:
        yield "", html[end:], state()[1]


def learned_scores(pages: DataFrame, html: str = "html", sample: int = LABELLED_PAGES) -> dict[str, float]:
    """Score of a word (under the empty string) and of each tag, from about ``sample`` pages that mark their main text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for tag, text, marked in tokens(page):
                    found[tag, marked] += len(text.split()) if text else 1
        keys = [*found]
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()), pa.array([found[k] for k in keys], pa.int64())], ["tag", "marked", "n"])

    labelled = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(html)
    share = min(1.0, sample / max(1, pages.count()))
    drawn = labelled.where(F.shiftrightunsigned(F.xxhash64(html), 11) / F.lit(2.0**53) < share)
    rows = drawn.mapInArrow(count, "tag string, marked boolean, n bigint").groupBy("tag", "marked").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tag").limit(1000).collect()
    inside = {r["tag"]: r["n"] for r in rows if r["marked"]}
    outside = {r["tag"]: r["n"] for r in rows if not r["marked"]}
    both = sum(inside.values()) + 1, sum(outside.values()) + 1
    ratio = {t: math.log((inside.get(t, 0) + 0.5) / both[0]) - math.log((outside.get(t, 0) + 0.5) / both[1]) for t in {*inside, *outside, ""}}
    return {t: max(1.0, r) if t == "" else min(-0.1, r) for t, r in ratio.items()}


def main_text(html: str, scores: dict[str, float]) -> str:
    """The best-scoring stretch of a page, one line per block."""
    found = [(tag, SPACE.split(unescape(text).strip()) if text.strip() else [], text) for tag, text, _ in tokens(html)]
    best, total, start, stretch = 0.0, 0.0, 0, (0, 0)
    for i, (tag, words, text) in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        total += scores.get(tag, -0.5) if tag else scores[""] * len([w for w in words if w])
        if total > best:
            best, stretch = total, (start, i + 1)
    blocks = [""]
    for tag, _, text in found[slice(*stretch)]:
        if tag in BLOCKS:
            blocks.append("")
        else:
            blocks[-1] += " " if tag in SPACES else unescape(text)
    return "\n".join(b for b in (SPACE.sub(" ", b).strip() for b in blocks) if b)


def extract_main_text(pages: DataFrame, scores: dict[str, float], html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page in the column ``into``.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by line ends in page order.  A null or empty page and one
    without words give an empty text.  Pages are read whole, broken markup included.
    A column that is called as ``into`` is replaced.
    """
    def run(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", scores) for page in column.to_pylist()], pa.string())

    return in_short_batches(pages).withColumn(into, F.arrow_udf(run, "string")(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, learned_scores(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
