"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block of a page becomes a line.  A line weighs
as much as it has text that is neither link text nor inside a menu, notice,
advert, form or other furniture; if the page marks its article, only lines of the
article weigh anything.  The weights are summed over sliding windows of lines.
The text begins where the sums surge and ends where they dive for the last time,
with the lines that adjoin it; every line between the two points that is no furniture
is kept, also one that is all links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package

#: Lines of a window, and the text in it that makes a surge on pages without a marked article.
WINDOW, SURGE_CHARS = 3, 80

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
#: Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
BLOCKS = {"p", "div", "section", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
          "table", "tr", "td", "th", "caption", "blockquote", "pre", "hr", "figure", "figcaption", "address", "details",
          "summary", "fieldset", "body", "html", "head"} | FURNITURE
VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Classes, ids and roles that mark an element as furniture: whole names, made of nothing but such words and places.
MARK = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|overlay|"
        r"navbar|nav|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|replies|disqus|respond|"
        r"related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|widget|toolbar|pagination|"
        r"complementary|contentinfo|dialog|alert)")
PLACE = (r"(?:left|right|top|bottom|box|bar|links?|buttons?|form|list|section|area|users?|site|main|global|primary|secondary|"
         r"slot|unit|block|container|wrapper|wrap|inner|outer|\d+)")
#: What furniture links to; in front of a word they name parts of the article, such as post-header.
LINKED = r"(?:posts?|articles?|stories|items?|content|threads?)"
MARKED = re.compile(rf"(?<!\S)(?:{PLACE}[_-]+)*{MARK}(?:[_-]+(?:{MARK}|{PLACE}|{LINKED}))*(?!\S)", re.I)
#: Names that make even a paragraph of the article furniture.
ADVERT = re.compile(rf"(?<!\S)(?:{PLACE}[_-]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*)(?:[_-]+{PLACE})*(?!\S)", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def page_lines(page: str, by_name: bool = True) -> list[tuple[str, int, bool]]:
    """The blocks of a page in order: text, characters that count, whether inside its article.

    Without ``by_name``, no element outside the article is furniture for its name alone.
    Headings of the article never are, and its paragraphs only if they are adverts.
    """
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    counted = skipped = links = articles = at = 0
    opened: list[tuple[str, bool, bool, bool]] = []  # name, furniture, link, article

    def end_line() -> None:
        nonlocal counted
        joined = " ".join(html.unescape("".join(text)).split())
        if joined or skipped and lines and lines[-1][0]:  # furniture leaves an empty line
            lines.append((joined, counted, articles > 0))
        text.clear()
        counted = 0

    def add(piece: str) -> None:
        nonlocal counted
        if piece and not skipped:
            text.append(piece)
            counted += 0 if links else len(piece.strip())

    while True:
        tag = TAG.search(page, at)
        add(page[at: tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name in BLOCKS:
            end_line()
        if tag[1]:
            if any(x[0] == name for x in opened):
                while True:
                    was, furniture, link, article = opened.pop()
                    skipped, links, articles = skipped - furniture, links - link, articles - article
                    if was == name:
                        break
        elif name in ("svg", "math") and tag[3].endswith("/"):
            continue
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            names = " ".join("".join(m) for m in NAMES.findall(tag[3])) if "=" in tag[3] else ""
            article = name in ("article", "main")
            named = (by_name or articles) and not (articles and name == "p") and name not in HEADINGS
            furniture = name in FURNITURE or name not in ("html", "body", "article", "main") and bool(
                named and names and MARKED.search(names) or articles and name == "p" and names and ADVERT.search(names)
                or tag[3] and HIDDEN.search(tag[3]))
            if name in ("p", "li") and opened and opened[-1][0] == name:
                opened.pop()
            opened.append((name, furniture, name == "a", article))
            skipped, links, articles = skipped + furniture, links + (name == "a"), articles + article
    end_line()
    return lines


def main_text(page: str) -> str:
    """The text between the first surge and the last dive; empty if there is none."""
    lines = page_lines(page)
    marked = any(inside and text for text, _, inside in lines)
    if not marked and (ARTICLE.search(page) or not any(text for text, _, _ in lines)):
        # An element that holds the article, or all text, is no furniture, whatever its name.
        lines = page_lines(page, by_name=False)
        marked = any(inside and text for text, _, inside in lines)
    if not any(text for text, _, _ in lines):
        return ""
    # In a marked article every line makes a surge of its own, however short.
    weight = np.array([(SURGE_CHARS + n if inside else 0) if marked else n * (n >= 0.3 * len(text))
                       for text, n, inside in lines], float) * np.array([bool(text) for text, _, _ in lines])
    sums = np.convolve(weight, np.ones(WINDOW))[WINDOW - 1:]  # of the window that begins at each line
    high = np.flatnonzero(sums >= min(SURGE_CHARS, sums.max()))
    if not sums.max():
        return ""
    surge, dive = high[0], min(len(lines), high[-1] + WINDOW)
    while surge and weight[surge - 1]:  # short lines right before and after belong to the text
        surge -= 1
    while dive < len(lines) and weight[dive]:
        dive += 1
    while not weight[surge]:
        surge += 1
    while not weight[dive - 1]:
        dive -= 1
    return "\n".join(text for text, _, inside in lines[surge:dive] if text and (inside or not marked))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page (``html``), with its length ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  NULL or empty pages and pages
    without text have an empty text.  Repeated rows are extracted each; other
    columns are ignored.
    """
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [main_text(page) for page in rows["html"]]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
