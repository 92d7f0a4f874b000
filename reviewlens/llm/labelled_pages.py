"""Small labelled web pages that the main-text model learns from.

The pages are made up. They put an article into the containers that publishing systems use for
it, or into one without a name or straight into the page, among the menus, notices, adverts and
comments that surround or interrupt articles.
"""

from __future__ import annotations

from collections.abc import Iterator

ARTICLE = ["article", "main", "div.content", "div.article", "div.post", "section.entry", "div.story", "div.body", "div.text"]
AROUND = [
    "nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.sidebar", "div.cookie", "div.notice",
    "div.banner", "div.menu", "ul.menu", "div.comments", "section.comments", "div.comment", "ol.comment", "div.related",
    "div.share", "div.social", "div.promo", "div.newsletter", "div.breadcrumbs", "div.footer", "div.header", "div.navigation",
    "div.popup", "div.consent", "div.sponsored", "div.login", "div.subscribe", "section.reviews", "div.replies", "div.widget",
    "div.alert", "div.copyright", "div.nav", "div.advertisement", "figure.ad", "div.tags", "dialog", "button",
    "div.discussion", "section.responses", "div.disqus_thread", "div.feedback", "div.disclaimer",
]
PLAIN = ["div", "section", "td", "div", "body"]
FRAMES = ["", "wrapper", "container", "page", "layout", "row", "column", "site", "inner", "outer"]
PROSE = "A sentence of the article that tells the reader something at some length, as articles do."


def _element(kind: str, inside: str, main: bool) -> str:
    tag, _, name = kind.partition(".")
    named = f' class="{name}"' if name else ""
    return f'<{tag}{named} data-main="{int(main)}">{inside}</{tag}>'


def labelled_pages() -> Iterator[str]:
    """HTML in which ``data-main`` tells whether an element, and what it holds down to the next
    such mark, belongs to the article (1) or stands around it (0). What has no mark above it is
    the frame of the page."""
    inner = [
        f"<p>{PROSE}</p>", f"<div><p>A few words.</p></div><blockquote><p>{PROSE}</p></blockquote>",
        '<ul><li>One thing.</li><li>Another</li></ul>', f"<div>{PROSE}</div><section><h3>Part</h3><p>{PROSE} {PROSE}</p></section>",
        '<figure><img src="x.png"><figcaption>What it shows</figcaption></figure><div><a href="/z">Source</a></div>',
    ]
    talk = f"<div><p>{PROSE} {PROSE}</p></div><div>{PROSE}</div>"
    other = [
        '<ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul>', "A short line.", f"<p>{PROSE}</p>",
        '<a href="/">Home</a> <a href="/x">More</a>', "<div>A short line</div>",
    ]
    rare = {0: talk, 6: "<h1>The site</h1>"}
    plain = ['<a href="/">Home</a> | <a href="/x">More</a>', "A short line", "<p>All rights reserved.</p>"]
    for k in range(4 * len(AROUND)):
        around = AROUND[k % len(AROUND)]
        second = AROUND[(k * 7 + k // len(AROUND)) % len(AROUND)]
        article = PLAIN[k // 3 % len(PLAIN)] if k % 3 == 0 else ARTICLE[(k - k // 3) % len(ARTICLE)]
        within = AROUND[5:][(k * 5) % (len(AROUND) - 5)]
        text = (
            f"<h1>The headline</h1><p>{PROSE} <b>Bold</b> <a href='/y'>a link</a></p>{inner[k % 5]}"
            f"{_element(within, other[(k + 1) % 5], False)}{_element(second, other[k % 5], False) if k % 2 else ''}<h2 class='x'>Part</h2><p class='x'>{PROSE}</p><table><tr><td>1</td></tr></table>"
        )
        before, after = _element(around, rare.get(k % 12, other[k % 5]), False), _element(second, other[(k + 2) % 5], False)
        if k % 2:
            after += _element("div", plain[k // 2 % 3], False)
        if k % 5 == 0 and article != "body":  # comments under a name that tells nothing
            after += _element("div", talk, False)
        head = "<html><head data-main=\"0\"><title>The headline</title></head>"
        if article == "body":
            yield f"{head}{_element('body', before + text + after, True)}</html>"
            continue
        main = _element(article, f"<div>{text}</div>" if k % 7 == 0 else text, True)
        if k % 16 == 3:  # some articles go on in another container
            main += _element("div", f"<p>{PROSE} {PROSE}</p>", True)
        if article == "td":
            main = f"<table><tr>{_element('td', plain[0], False)}{main}</tr></table>"
        if k % 4 < 2:  # articles also stand deeper in the frame
            name = FRAMES[k // 4 % len(FRAMES)]
            main = f'<div class="{name}"><div>{main}</div></div>'
        yield f"{head}<body>{before}{main}{after}</body></html>"
