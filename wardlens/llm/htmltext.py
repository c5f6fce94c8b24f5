"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element begins a line.  Adverts, forms, scripts and the like leave
nothing, menus, headers and footers a block of blank lines.  The lengths of what isn't a short link are summed over a
sliding window of lines.  Text begins where a sum surges and ends at the dive, where windows are empty; all lines between are kept,
short and linked ones too.  On pages with article markup, stretches apart from it need long lines to count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, SURGE = 3, 120
# Links of so many characters are text; shorter ones may be entries of a menu.
LONG_LINK = 80

# Elements whose content is never text of the page.
_RAW = "script|style|iframe|textarea"  # up to the end of the page without an end tag, as in browsers
_UNSEEN = "template|noscript|svg|object|canvas|select|button"
_CHROME = {"nav", "aside", "footer", "form", "dialog", "menu"}
_CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu"}
# What a class or id names comes last in it, but for words that only say what part of a page it is: "share-buttons" are for sharing, a "share-price" isn't.
_PART = (r"(?:[-_]+(?:area|bar|block|body|bottom|box|btn|button|buttons|container|content|form|group|inner|item|items|label|left|link|links|list|main|media|message"
         r"|outer|overlay|panel|posts?|primary|right|secondary|section|signup|slot|text|title|top|unit|widget|wrap|wrapper|\d+))*(?:$|\s)")
_CHROME_NAMES = re.compile(
    r"(?:^|[-_\s])(?:nav(?:bar|igation)?|menu|sidebar|side-bar|footer|masthead|ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent"
    r"|notices?|popup|modal|newsletter|subscribe|social|share|sharing|related|breadcrumbs?|comments?|commentlist|respond|disqus)" + _PART, re.I)
_COMMENT = re.compile(r"(?:^|\s)(?:(?:user|reader)[-_])?(?:comment|reply)" + _PART, re.I)
# Chrome that stands between the text and the rest of the page, and not within the text.
_APART = {"nav", "header", "footer", "menu"}
_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
              "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = {"h1", "h2", "h3"}
_TEXT = {"article", "main", "section", "div", "p", *_HEADINGS}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# A tag ends at the next one at the latest, which keeps the time in proportion to the page.
_REST = r"\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>"
_HIDDEN_RAW = re.compile(rf"<!--.*?(?:-->|\Z)|<({_RAW}){_REST}.*?(?:</\1\s*>|\Z)", re.I | re.S)
_HIDDEN = re.compile(rf"<svg{_REST}(?<=/>)|<({_UNSEEN}){_REST}.*?</\1\s*>", re.I | re.S)
_START, _END = re.compile(rf"<({_UNSEEN})\b", re.I), re.compile(rf"</({_UNSEEN})\s*>", re.I)
# Without an end tag the head ends before the first thing that can't be in it.
_HEAD = re.compile(rf"<head{_REST}(?:(?:(?!<(?:body|head)\b).)*?</head\s*>|(?:\s+|<(?:meta|link|base){_REST}|<title{_REST}(?:(?!<(?:body|head|title)\b).)*?</title\s*>)*+)", re.I | re.S)
_TAG = re.compile(r"<(?:(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|[!?][^<>]*>)")
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _is_chrome(name: str, attributes: str, in_article: bool) -> bool:
    if name in _CHROME or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name == "article":
            if key.lower() != "role" and _COMMENT.search(value):
                return True
            continue
        if key.lower() == "role" and value.lower() in _CHROME_ROLES or key.lower() != "role" and _CHROME_NAMES.search(value):
            return True
    return False


def _without_hidden(page: str) -> str:
    """The page without comments, its head and unseen elements; of those without an end tag only the start tag goes."""
    page = _HIDDEN_RAW.sub(" ", page)
    last = {tag[1].lower(): tag.start() for tag in _END.finditer(page)}
    page = _START.sub(lambda tag: tag[0] if tag.start() < last.get(tag[1].lower(), -1) else f"<span {tag[1]}", page)
    return _HEAD.sub("<hr>", _HIDDEN.sub(" ", page))


def _unclosed(tags: list[re.Match]) -> set[int]:
    """Where elements begin that have no end tag of their own."""
    open_tags: dict[str, list[int]] = {}
    for tag in tags:
        same = open_tags.setdefault((tag[2] or "").lower(), [])
        if not tag[1]:
            same.append(tag.start())
        elif same:
            same.pop()
    return {at for same in open_tags.values() for at in same}


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines as (text, characters that aren't a short link, whether in article markup), with blank lines for menus, headers and footers."""
    page = _without_hidden(page)
    tags = list(_TAG.finditer(page))
    unclosed = _unclosed(tags)
    lines: list[tuple[str, int, bool]] = []
    now: list[str] = []
    articles, chrome, depth, linked, in_link, in_item, heading, loose = 0, "", 0, 0, False, False, False, False

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(now)).split())
        if text:
            only_link = not articles and not heading and linked >= len("".join(now).strip()) and len(text) < LONG_LINK
            # A list item that is a short link is a menu entry.
            lines.append(("" if only_link and in_item else text, 0 if only_link else len(text), articles > 0))
        now.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not chrome:
            now.append(text)
            linked += len(text) if in_link else 0

    at = 0
    for tag in tags:
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        closing = bool(tag[1])
        if chrome:
            # Without an end tag of its own an element ends where text may begin.
            if loose and not closing and name in _TEXT:
                chrome = ""
            else:
                if name == chrome and name not in _VOID and not (tag[3] or "").endswith("/"):
                    depth += -1 if closing else 1
                    if not depth:
                        chrome = ""
                elif closing and name in ("article", "main", "body") and (articles or name == "body"):  # the element was never closed
                    chrome, articles = "", max(articles - (name != "body"), 0)
                continue
        if name in _BLOCKS:
            end_line()
            in_item = name == "li" and not closing or in_item and name not in ("li", "ul", "ol", "menu")
            heading = name in _HEADINGS and not closing
        elif name == "br":
            now.append(" ")
        elif name == "a":
            in_link = not closing
        if not closing and name not in _VOID and _is_chrome(name, tag[3] or "", articles > 0):
            end_line()
            if name in _APART:
                lines += [("", 0, False)] * WINDOW
            chrome, depth, loose = name, 1, tag.start() in unclosed
        elif name in ("article", "main"):
            articles = max(articles + (-1 if closing else 1), 0)
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The lines of a page between surges and dives, joined by blank lines; empty for a null page and one without text."""
    lines = page_lines(page or "")
    least = SURGE if any(article for *_, article in lines) else 1
    sizes = [size + (SURGE if size and article else 0) for _, size, article in lines]
    sums = [sum(sizes[max(i - WINDOW // 2, 0):i + WINDOW // 2 + 1]) for i in range(len(sizes))]
    kept: list[str] = []
    start = 0
    for i in range(len(lines) + 1):
        if i == len(lines) or not sums[i]:  # the dive: no text on either side
            if max(sums[start:i], default=0) >= least:
                kept += [text for text, *_ in lines[start:i] if text]
            start = i + 1
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in column ``name``, in place of the markup.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by two line feeds.  Null, empty and text-free pages give an empty text.  Time grows in proportion to
    the length of a page, whatever its markup.
    """
    @F.pandas_udf("string")
    def texts(column):
        return column.map(main_text, na_action=None)

    return pages.withColumn(name, texts(F.col(html_column))).drop(*([html_column] if html_column != name else []))
