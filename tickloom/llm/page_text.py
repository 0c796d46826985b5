"""Main text of web pages by text density.

Parser events cut a page into lines of text, one per block element, and count the
tags in each. The ratio of text to tags is high in running prose and low in menus;
text in menus, forms, adverts and the like, known by element, role or class, counts
as zero. The ratios are smoothed along the page with a Gaussian, so that a short
paragraph between long ones keeps up with them, and lines above the threshold form
the content clusters. The content region is then everything in the articles that
hold a cluster, or on pages without one in the smallest element around all clusters,
except the text known to be something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without a text of their own and without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text; all others end the line before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr td th".split()
)
#: Elements that never hold a page's main text.
OUTSIDE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video audio".split()
)
#: Those of them that can stand around a ``main`` element, if only because their end tag is missing.
AROUND = frozenset("aside dialog footer form menu nav".split())
#: Elements that leave an open head open.
HEAD = frozenset("base html link meta noscript script style template title".split())
#: Words of class, id and role values that mark something other than the main text.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notification popup promo promoted related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say what form an element has. Inside an article a name marks an element if it holds nothing but
#: marking words and these: "comment-list" does, "share-price" and "related-work" don't.
FORM_WORDS = frozenset(
    "area articles bar block body box button buttons container content count form group icons inner item items links list "
    "outer panel posts reader row section slot stories text thread title top unit user wrap wrapper".split()
)
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "p pre section table ul".split()
)
_WORD = re.compile(r"[a-z]+")


class _Lines(HTMLParser):
    """Collects ``[text, tags, region, element]`` for each line of a page, and its elements.

    Elements are numbered in the order in which they begin, so parents come before children.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.inside = Counter()  # open elements by name
        self.names, self.parents, self.marks = [""], [0], [False]
        self.parts: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, region, element = self.open[-1]
            self.lines.append([text, self.tags, region, element])
        self.parts, self.tags = [], 0

    def _marked(self, tag: str, attrs: list) -> bool:
        if tag in OUTSIDE:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header":
            return not self._in_article()
        names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
        if not self._in_article():
            return any(w in MARKED for name in names for w in _WORD.findall(name))
        for name in " ".join(names).split():
            words = set(_WORD.findall(name))
            if words & MARKED and words <= MARKED | FORM_WORDS:
                return True
        return False

    def _in_article(self) -> bool:
        return self.inside["main"] + self.inside["article"] > 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD:
            self._close("head")
        if tag in ENDS_PARAGRAPH and self.inside["p"]:
            self._close("p")
        marked = self._marked(tag, attrs)
        if tag not in INLINE or marked:
            self._end_line()
        self.tags += 1
        if tag in VOID:
            if tag in ("br", "img"):
                self.parts.append(" ")
            return
        if tag in ("td", "th"):
            self.parts.append(" ")
        _, region, parent = self.open[-1]
        element = len(self.names)
        self.names.append(tag)
        self.parents.append(parent)
        self.marks.append(marked)
        if tag not in INLINE and not self._in_article() and tag not in ("p", "li", "tr", "h1", "h2", "h3", "h4", "h5", "h6"):
            region = element
        self.open.append((tag, region, element))
        self.inside[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, tag: str) -> None:
        """End the innermost open element of this name and all in it; nothing if there is none."""
        if not self.inside[tag]:
            return
        ends, name = False, ""
        while name != tag:
            name, _, element = self.open[-1]
            if not ends and (name not in INLINE or self.marks[element]):
                self._end_line()
                ends = True
            self.open.pop()
            self.inside[name] -= 1

    def handle_endtag(self, tag):
        self.tags += 1
        self._close(tag)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        self.parts.append(data)

    def close(self):
        super().close()
        self._end_line()


def _outside(page: _Lines) -> list[bool]:
    """For each element, whether its text is known to be something else than main text.

    A mark holds for everything in an element, but not for a ``main`` in it, nor for an
    ``article`` with most of the page's text. A form, or an element marked by its names,
    is only a wrapper if it holds most of the text and next to nothing unmarked stands
    outside it; a long list of comments has the article outside it.
    """
    mark = [0]  # nearest marked element around each element, or -1 if none of its text can count, -2 not even in a main
    for k in range(1, len(page.names)):
        name, around = page.names[k], mark[page.parents[k]]
        if around == -2 or name in OUTSIDE and name not in AROUND:
            mark.append(-2)
        elif name == "main":
            mark.append(0)
        elif around == -1 or name in OUTSIDE and name != "form":
            mark.append(-1)
        else:
            mark.append(k if page.marks[k] else around)
    sizes, own = [0] * len(mark), [0] * len(mark)
    for text, _, _, element in page.lines:
        if mark[element] >= 0:
            sizes[element] += len(text)
            own[mark[element]] += len(text)
    for k in range(len(mark) - 1, 0, -1):
        sizes[page.parents[k]] += sizes[k]
    most = [2 * size > sizes[0] for size in sizes]
    wrappers, unmarked = set(), own[0]
    for k in range(1, len(mark)):
        if mark[k] == k and most[k]:
            if 10 * unmarked >= sizes[k]:
                break
            wrappers.add(k)
            unmarked += own[k]
    out = [False]
    for k in range(1, len(mark)):
        if mark[k] < 0:
            out.append(True)
        elif page.names[k] == "main" or page.names[k] == "article" and most[k]:
            out.append(False)
        else:
            out.append(out[page.parents[k]] or page.marks[k] and k not in wrappers)
    return out


def _content(page: _Lines, clusters: list[int]) -> list[bool]:
    """For each line, whether it belongs to the content region of the lines in ``clusters``."""
    regions = {page.lines[k][2] for k in clusters}
    if not regions or any(page.names[r] in ("main", "article") for r in regions):
        return [line[2] in regions for line in page.lines]
    held = [k in regions for k in range(len(page.names))]  # regions in each element
    for k in range(len(held) - 1, 0, -1):
        held[page.parents[k]] += held[k]
    around = max(k for k, n in enumerate(held) if n == len(regions))
    if page.names[around] in ("", "html", "body"):
        # Menus without a mark stand here too, before and after the text.
        return [clusters[0] <= k <= clusters[-1] or line[2] in regions for k, line in enumerate(page.lines)]
    inside = [False] * len(page.names)
    for k in range(around, len(inside)):
        inside[k] = k == around or inside[page.parents[k]]
    return [inside[line[3]] for line in page.lines]


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Values averaged along the page with Gaussian weights; the ends repeat the last value."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Main text of a page, one block per line; empty if there is none."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    known = _outside(page)
    outside = [known[element] for *_, element in page.lines]
    ratio = np.array([0.0 if o else len(line[0]) / max(1, line[1]) for line, o in zip(page.lines, outside, strict=True)])
    density = smoothed(ratio, sigma)
    # A line of links beside prose is lifted by smoothing, so a cluster also needs a line that is dense itself.
    both = np.minimum(ratio, density)
    least = min(density.std(), both.max())
    clusters = [k for k, (o, d) in enumerate(zip(outside, both, strict=True)) if not o and d >= least]
    content = _content(page, clusters)
    return "\n".join(line[0] for line, o, c in zip(page.lines, outside, content, strict=True) if c and not o)


def main_text_column(html: Column, sigma: float = 1.0) -> Column:
    """``main_text`` of a column of whole pages; null pages give an empty text.

    Each page is judged by itself, so repeated rows get equal texts.
    """

    @F.pandas_udf("string")
    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(page, sigma) for page in batch], dtype="object")

    return texts(html)
