"""The main text of web pages, by a graphical model on the tree of a page's elements.

Each element is part of the page's frame, of the article, or of what stands around or inside the
article: menus, adverts, comments. Its tag and its names are evidence, and so is the text that it
holds, so that an article is found in containers of any name. So is its parent, since elements
mostly belong where their parents do. Messages passed up and then down the tree give each element
the probability that it belongs to the article, with all evidence of the page taken into account.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from math import exp, log

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg\b(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>"""
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)>""",
    re.S | re.I,
)
# A comment or raw element that does not end.
_OPEN_END = re.compile(
    r"<!--(?!.*-->\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?!.*(?:</\1\s*|/)>\Z)", re.S | re.I
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARK = re.compile(r'data-main="([01])"')
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# A misplaced end tag of an inline element or paragraph closes nothing outside these.
_BARRIERS = set("article aside body div footer form header li main nav section table td th ul ol dl button".split())
# What holds the text of its paragraphs, headings and phrases. Lists and tables hold their own, which
# says little: they are in articles and in menus.
_PARTS = set("article aside body button center dd details dialog div fieldset figure footer form header html main nav section td th".split())
_LISTS = set("dl menu ol select table ul".split())
# What stands around articles by its tag alone, however little text a page has.
_FRAMING = set("aside button dialog footer form head header nav".split())
_STOPS = re.compile(r"[.!?…](?=\s|[\"'”»)]|\Z)|[。！？।؟۔]")
# An open element of the first kind ends where one of the same group begins beside it.
_SIBLINGS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"}), ({"option"}, {"select"})]


@dataclass
class Element:
    """An element with its own evidence; ``parent`` is its number, -1 at the top.

    ``holder`` is the number of the part or list that the element's text counts for. That one has
    the characters of its text, those of them in links, how many sentences end there, and whether
    there is a headline."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    main: bool | None = None
    holder: int = 0
    linked: bool = False
    characters: int = 0
    link_characters: int = 0
    sentences: int = 0
    headline: bool = False

    @property
    def distinct(self) -> bool:
        """Whether it can well differ from its parent: a plain paragraph or phrase hardly does."""
        return bool(self.names) or self.tag in _PARTS or self.tag == "head"


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements in page order, parents first, and the texts: (number of its element, text), where
    a text of None ends a block. Missing and misplaced end tags are put right as browsers do in
    the common cases. Scripts, styles and comments are left out."""
    elements, texts, stack = [Element("", -1)], [], [0]

    depths: dict[str, list[int]] = {}  # where in the stack each tag is open

    def deepest(tags: set[str]) -> int:
        return max([depths[t][-1] for t in tags if depths.get(t)], default=0)

    def close(tags: set[str], within: set[str]) -> None:
        depth = deepest(tags)
        if depth and depth >= deepest(within):
            for element in stack[depth:]:
                depths[elements[element].tag].pop()
            del stack[depth:]

    at, last = 0, page.rfind(">") + 1  # no tag ends behind the last >
    for token in _TOKEN.finditer(page, 0, last):
        if token.start() > at:
            texts.append((stack[-1], html.unescape(page[at : token.start()])))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            texts.append((stack[-1], None))
        if token["end"]:
            close({tag}, _BARRIERS if tag in _INLINE or tag == "p" else set())
            continue
        if tag not in _INLINE and tag not in _EMPTY:
            close({"p"}, _BARRIERS)
        for group, within in _SIBLINGS:
            if tag in group:
                close(group, within)
        if tag in _EMPTY:
            continue
        found = " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"]))
        mark = _MARK.search(token["attributes"])
        above = elements[stack[-1]]
        elements.append(Element(
            tag, stack[-1], [w.lower().rstrip("s") for w in _WORDS.findall(found)], main=mark and mark[1] == "1",
            holder=len(elements) if tag in _PARTS or tag in _LISTS or tag == "head" else above.holder,
            linked=above.linked or tag == "a",
        ))
        if tag == "h1":
            elements[above.holder].headline = True
        depths.setdefault(tag, []).append(len(stack))
        stack.append(len(elements) - 1)
    rest = "" if at == last and _OPEN_END.match(page, token.start() if at else 0, last) else page[at:]
    if rest := rest.partition("<!--")[0]:
        texts.append((stack[-1], html.unescape(rest)))
    for element, text in texts:
        if text and (size := len(text.strip())):
            holder = elements[elements[element].holder]
            holder.characters += size
            if elements[element].linked:
                holder.link_characters += size
            else:
                holder.sentences += len(_STOPS.findall(text))
    return elements, texts


def content(element: Element) -> list[str]:
    """What the text that a part of the page holds itself looks like; nothing for other elements."""
    if element.tag and element.tag not in _PARTS:
        return []
    size = element.characters
    if not size:
        kind = "empty"
    elif element.link_characters * 2 > size:
        kind = "links"
    elif size >= 1000 or (size >= 160 and element.sentences >= 2):
        kind = "prose"
    else:
        kind = "sentence" if element.sentences and size >= 40 else "short"
    where = "cell" if element.tag in ("td", "th") else "part"
    return [f"{where}:{kind}", f"{where}:headline"] if element.headline else [f"{where}:{kind}"]


def evidence(element: Element) -> list[str]:
    """What a single element shows: its tag, each word of its names, and what its text is like."""
    return [f"<{element.tag}>", *(f".{name}" for name in dict.fromkeys(element.names)), *content(element)]


FRAME, ARTICLE, AROUND = STATES = range(3)


@dataclass(frozen=True)
class PageModel:
    """Logarithms: ``shown[e]`` of the chance of evidence ``e`` in each state, and
    ``together[distinct][parent][child]`` of the chance of a child's state given its parent's;
    ``behind`` of the chance that a part in each state stands behind the article."""

    shown: dict[str, tuple[float, ...]]
    together: tuple[tuple[tuple[float, ...], ...], ...]
    behind: tuple[float, ...]

    def own(self, element: Element) -> list[float]:
        """Log likelihood of the element's evidence in each state."""
        known = [self.shown[e] for e in evidence(element) if e in self.shown]
        return [sum(x) for x in zip(*known)] if known else [0.0] * len(STATES)

    def marginals(self, elements: list[Element], behind: int | None = None) -> list[float]:
        """Probability that each element belongs to the article (sum-product, exact on a tree).
        Elements from number ``behind`` on follow the article."""
        down = [[[exp(x) for x in row] for row in rows] for rows in self.together]
        back = [list(zip(*rows)) for rows in down]
        up = [self.own(x) for x in elements]  # log belief from below
        for x, logs in zip(elements[behind:] if behind else (), up[behind:] if behind else ()):
            if x.tag in _PARTS:
                logs[:] = [a + b for a, b in zip(logs, self.behind)]
        sent = [(0.0,) * len(STATES)] * len(elements)
        for k in range(len(elements) - 1, 0, -1):
            sent[k] = _passed(up[k], down[elements[k].distinct])
            parent = up[elements[k].parent]
            for state in STATES:
                parent[state] += sent[k][state]
        full = [up[0]] * len(elements)
        for k in range(1, len(elements)):
            above = _passed([a - b for a, b in zip(full[elements[k].parent], sent[k])], back[elements[k].distinct])
            full[k] = [a + b for a, b in zip(up[k], above)]
        chances = []
        for logs in full:
            top = max(logs)
            chances.append(exp(logs[ARTICLE] - top) / sum(exp(x - top) for x in logs))
        return chances


def _passed(logs: list[float], chances: list) -> tuple[float, ...]:
    """Logarithms of ``chances`` times the exponentials of ``logs``, up to a common factor."""
    top = max(logs)
    a, b, c = [exp(x - top) for x in logs]
    return tuple([log(x * a + y * b + z * c) for x, y, z in chances])


def end_of_article(elements: list[Element], belongs: list[bool]) -> int:
    """Number of the first element behind the article: behind the outermost element that belongs
    to it around most of its text. The number of elements if there is none."""
    sizes = [(x.characters - x.link_characters) * (3 if x.headline else 1) * b for x, b in zip(elements, belongs)]
    top = max(range(len(elements)), key=sizes.__getitem__)
    if not sizes[top]:
        return len(elements)
    while top and belongs[elements[top].parent]:
        top = elements[top].parent
    return next((k for k in range(top + 1, len(elements)) if elements[k].parent < top), len(elements))


# Added to all counts, so that nothing is impossible.
SMOOTHING = 0.1


def states_of(elements: list[Element]) -> list[int]:
    """The labelled state of each element: that of its mark, or else of its parent."""
    states = [FRAME]
    for x in elements[1:]:
        states.append(states[x.parent] if x.main is None else ARTICLE if x.main else AROUND)
    return states


def train(pages: Iterable[str]) -> PageModel:
    """Model from pages whose elements are marked ``data-main``; unmarked elements are like their
    parents, and the frame at the top. Marked elements and the frame teach what names mean, and
    the tags of those without a name; all parts teach what their text looks like."""
    shown, pairs, named, parts = [Counter() for _ in STATES], Counter(), Counter(), Counter()
    placed, later = Counter(), Counter()
    for page in pages:
        elements, _ = parse(page)
        states = states_of(elements)
        end = end_of_article(elements, [s == ARTICLE for s in states])
        placed.update(s for x, s in zip(elements, states) if x.tag in _PARTS)
        later.update(s for x, s in zip(elements[end:], states[end:]) if x.tag in _PARTS)
        for x, state in zip(elements[1:], states[1:]):
            pairs[x.distinct, states[x.parent], state] += 1
            if x.main is not None or (state == FRAME and x.distinct):
                named[state] += 1
                shown[state].update([f".{name}" for name in dict.fromkeys(x.names)] or [f"<{x.tag}>"])
            for kind in content(x):
                parts[state, kind.split(":")[0]] += not kind.endswith("headline")
                shown[state][kind] += 1

    def chance(e: str, state: int) -> float:
        of = named[state] if e[0] in "<." else parts[state, e.split(":")[0]]
        return log((shown[state][e] + SMOOTHING) / (of + 5 * SMOOTHING))

    def share(d: bool, a: int, b: int) -> float:
        return log((pairs[d, a, b] + SMOOTHING) / (sum(pairs[d, a, s] for s in STATES) + len(STATES) * SMOOTHING))

    return PageModel(
        {e: tuple(chance(e, s) for s in STATES) for e in set().union(*shown)},
        tuple(tuple(tuple(share(d, a, b) for b in STATES) for a in STATES) for d in (False, True)),
        tuple(log((later[s] + SMOOTHING) / (placed[s] + 2 * SMOOTHING)) for s in STATES),
    )


def main_text(page: str | None, model: PageModel) -> str:
    """Texts of the elements that belong to the article: one line for each block, white space
    turned into single spaces. Where nothing looks like an article, as in a plain text or a page
    of a few words, all that does not stand around one counts. Empty for a null or empty page."""
    if not page:
        return ""
    elements, texts = parse(page)
    belongs = [p > 0.5 for p in model.marginals(elements)]
    end = end_of_article(elements, belongs)
    if any(belongs[end:]):  # is that a part of the article, or comments on it?
        belongs = [p > 0.5 for p in model.marginals(elements, behind=end)]
    if not any(text and belongs[element] and not text.isspace() for element, text in texts):
        by_name = replace(model, shown={e: x for e, x in model.shown.items() if e[0] == "." or e[1:-1] in _FRAMING})
        belongs = [True]
        for x in elements[1:]:
            own = by_name.own(x)
            belongs.append(belongs[x.parent] and own[AROUND] <= max(own[FRAME], own[ARTICLE]))
    blocks: list[list[str]] = [[]]
    for element, text in texts:
        if text is None:
            blocks.append([])
        elif belongs[element]:
            blocks[-1].append(text)
    lines = (" ".join("".join(block).split()) for block in blocks if block)
    return "\n".join(line for line in lines if line)


def extractor(spark: SparkSession, model: PageModel):
    """A column function from HTML to main text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), shared.value) for p in pages], pa.string())

    return extract
