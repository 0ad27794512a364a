"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of tags from the root. For every path the length of
its text and the punctuation in it are added up and set against the number of its blocks. The two ratios
are smoothed over neighbouring blocks and multiplied; paths above a threshold hold content. The main text
is what lies in the innermost article that holds most of the content, or else in the smallest element around
all content, without the parts whose tags or names mark them as menus, adverts, comments and the like. A name
does not count against an element that holds the article or most of the content.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from devicelens.llm.common import map_texts

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|<[/a-zA-Z][^>]*\Z""",
                   re.DOTALL)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe noembed noframes xmp svg math".split())  # never shown as text
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
s samp small span strike strong sub sup time tt u var wbr""".split())
PARAGRAPH_ENDS = set("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul""".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = set("ul ol dl table select menu".split())
NOT_CONTENT = set("head nav footer aside form button select menu dialog".split())
#: Names in class, id or role that mark a part of the page as something else than its article. Every word of a name must
#: be a mark or say only where or in what shape the part is: 'no-sidebar' and 'comments-open' tell of the page.
MARK = r"""(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|aside|nav|navbar|navigation|menus?|breadcrumbs?|comments?|
    replies|respond|disqus|cookies?|consent|gdpr|notices?|alerts?|popup|modal|newsletter|subscribe|signup|login|share|sharing|
    social|related|recommend\w*|footer|masthead|toolbar|widgets?|pagination|pager|search|hidden|contentinfo|complementary|
    dialog)"""
PLACE = r"""(?:site|page|main|global|top|bottom|left|right|primary|secondary|header|container|wrapper|wrap|inner|outer|area|
    box|bar|block|section|list|items?|links?|buttons?|icons?|form|posts?|articles?|stories|body|text|title|div|\d+(?:x\d+)?)"""
MARKS = re.compile(rf"(?:{PLACE}[_-]+)*{MARK}(?:[_-]+(?:{MARK}|{PLACE}))*", re.VERBOSE | re.IGNORECASE)
COMMENTS = re.compile(r"comment|replies|respond|disqus", re.IGNORECASE)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
WHOLE = {"html", "body", "main", "article"}  # names on these say nothing about a part


def is_content(tag: str, names: str, inside: list[tuple]) -> bool:
    if tag in NOT_CONTENT:
        return False
    if tag == "header":  # an article's own header holds its title
        return any(t in ("article", "main") for t, *_ in inside)
    return tag in WHOLE or not HIDDEN.search(names)


def marks(names: str) -> list[str]:
    return [name for value in NAMES.findall(names) for name in value.strip("\"'").split() if MARKS.fullmatch(name)]


def blocks(page: str) -> tuple[list[tuple[tuple[int, ...], str, str]], dict[int, list[str]]]:
    """(elements from the root, tag path, text) of each block that may be content, in page order; marks of elements."""
    out, stack, parts, elements = [], [], [], 0  # stack: tag, element, content, marked
    marked = {}
    at, end = 0, len(page)

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and all(s[2] for s in stack):
            own = [s for s in stack if s[0] not in INLINE or s[3]]
            out.append((tuple(s[1] for s in own), "/".join(s[0] for s in own), text))

    def pop_to(index: int) -> None:
        close_block()
        del stack[index:]

    while at < end:
        found = TOKEN.search(page, at)
        parts.append(page[at:found.start() if found else end])
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            open_ = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_ is not None:
                if tag in INLINE:
                    if all(s[0] in INLINE for s in stack[open_:]):
                        if not stack[open_][2] or stack[open_][3]:
                            close_block()
                        del stack[open_]
                else:
                    pop_to(open_)
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else end
            if tag not in ("svg", "math"):
                parts.append(" ")
            continue
        if tag in VOID:
            parts.append(" " if tag in ("br", "wbr", "hr") else "")
            if tag == "hr":
                close_block()
            continue
        if tag not in INLINE:
            close_block()
            closes = {"p"} if tag in PARAGRAPH_ENDS else SIBLINGS.get(tag, set())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in closes:
                    pop_to(i)
                    break
                if stack[i][0] in LISTS or (tag in PARAGRAPH_ENDS and stack[i][0] not in INLINE):
                    break
        content = is_content(tag, found[3], stack)
        named = marks(found[3])
        if not content or (named and tag not in WHOLE):
            close_block()
        if not found[3].rstrip().endswith("/") or tag in INLINE | PARAGRAPH_ENDS:
            elements += 1
            stack.append((tag, elements, content, bool(named) and tag not in WHOLE))
            if named:
                marked[elements] = named
    close_block()
    return out, marked


def path_ratios(paths: list[str], texts: list[str]) -> np.ndarray:
    """For each block: the smoothed text ratio times the smoothed punctuation ratio of its tag path."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in zip(paths, texts):
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1
    ratios = np.array([[length[p] / count[p], marks[p] / count[p]] for p in paths], float)
    near = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (near[:-2] + 2 * near[1:-1] + near[2:]) / 4
    return smooth[:, 0] * (smooth[:, 1] + 0.1)


def content_weights(found: list[tuple]) -> np.ndarray:
    """For each block: the length of its text if its path holds content, else 0."""
    scores = path_ratios([path for _, path, _ in found], [text for *_, text in found])
    return np.where(scores >= scores.std() * 0.5, [len(text) for *_, text in found], 0).astype(float)


def without_marked(found: list[tuple], marked: dict[int, list[str]]) -> list[tuple]:
    """The blocks outside elements marked by name, save those that hold the article or most of the content.

    If an article stands outside all marked elements, articles inside them are teasers or comments.
    """
    if not any(e in marked for elements, *_ in found for e in elements):
        return found
    held: dict[int, float] = defaultdict(float)
    around: dict[str, set[int]] = {"main": set(), "article": set()}
    parts, apart = set(), False
    weight = content_weights(found)
    for (elements, path, _), w in zip(found, weight):
        above = set()
        for element, tag in zip(elements, path.split("/")):
            held[element] += w
            if tag in around and (tag == "main" or element not in marked):
                around[tag] |= above
                apart |= not above
            if element in marked and tag not in WHOLE:
                above.add(element)
        parts |= above
    kept = around["main"] | (set() if apart else around["article"])
    kept |= {e for e in parts if 2 * held[e] > weight.sum() and not (apart and COMMENTS.search(" ".join(marked[e])))}
    dropped = parts - kept
    return [block for block in found if not dropped.intersection(block[0])] or found


def main_text(page: str | None) -> str:
    """The blocks of the main text, joined by line ends; empty if there is none."""
    found = without_marked(*blocks(page or ""))
    if not found:
        return ""
    weight = content_weights(found)
    held: dict[int, float] = defaultdict(float)
    order: dict[int, int] = {}
    articles = set()
    for (elements, path, _), w in zip(found, weight):
        for depth, (element, tag) in enumerate(zip(elements, path.split("/"))):
            held[element] += w
            order[element] = depth
            if tag in ("article", "main"):
                articles.add(element)
    whole = sum(weight)
    inner = [e for e in articles if held[e] >= 0.7 * max(whole, 1e-9)]
    if not inner:  # lengths are whole numbers, so their sums are exact
        inner = [e for e in held if whole and held[e] == whole]
    if not inner:
        return "\n".join(text for *_, text in found)
    best = max(inner, key=order.get)
    if best not in articles:  # a single paragraph is not the text: take what lies beside it too
        chain, path = next((elements, path.split("/")) for elements, path, _ in found if best in elements)
        at = chain.index(best)
        while at and path[at] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "blockquote", "pre"):
            at -= 1
        best = chain[at]
    return "\n".join(text for elements, _, text in found if best in elements)


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """The other columns of pages and ``text``; null markup gives an empty text."""
    return map_texts(pages, markup, lambda: lambda values: {"text": list(map(main_text, values))}, "text string")
