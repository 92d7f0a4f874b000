from itertools import product
from math import exp
from time import perf_counter

import pytest

from reviewlens.llm import html_text as H
from reviewlens.llm.labelled_pages import labelled_pages

MODEL = H.train(labelled_pages())
PAGES = {
    None: "", "": "", "<!-- <article><p>no</p></article>": "",
    '<body><nav><a href="/">Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<b> th</b>ree<br>four<p>five</article><footer>&copy; us</footer>':
        "A & B\nOne two three\nfour\nfive",
    '<div class="sidebar"><p>Buy</p></div><main><p class=x>Text</p><script>if (a<b) "</p>"</script><style>p{}</style>'
    '<div class="comments"><p>First!</p></div><aside>See also</aside><p>End &#x1F642;</p></main>': "Text\nEnd 🙂",
    '<ARTICLE><UL><LI>a<LI>b</UL><table><tr><td>1<td>2</table></ARTICLE><form>name</form>': "a\nb\n1\n2",
}


def test_pages(spark):
    df = spark.createDataFrame([(p,) for p in PAGES], "html string")
    rows = df.select("html", H.extractor(spark, MODEL)("html").alias("text")).collect()
    assert {r["html"]: r["text"] for r in rows} == PAGES


LONG = "This is a sentence of some length, as articles have. Another one follows it, and it is no shorter."


@pytest.mark.parametrize("start, end", [
    ('<div class="prose">', "</div>"), ("<div>", "</div>"), ("<section>", "</section>"), ("", ""),
    ("<div class=wrapper><div class=zq7><div>", "</div></div></div>"), ("<table><tr><td>", "</td></tr></table>"),
])
def test_articles_in_containers_of_any_name(start, end):
    menu = '<a href="/">Home</a> <a href="/news">All the news of today</a>'
    article = f"<h1>Title</h1><p>{LONG}</p><p>Short.</p><ul><li>a</li></ul><div class=ad>{LONG}</div><p>{LONG}</p>"
    page = (
        f"<html><head><title>Site</title></head><body><nav>{menu}</nav>{f'<div>{menu}</div>' if start else ''}{start}{article}{end}"
        f"<div class=comments><div><p>{LONG} {LONG}</p></div></div><div>Imprint</div><footer>{LONG}</footer></body></html>"
    )
    text = H.main_text(page, MODEL)
    want = f"Title\n{LONG}\nShort.\na\n{LONG}"
    assert text == want if start else text.startswith(want)


@pytest.mark.parametrize("name", ["discussion", "responses", "disqus_thread", "feedback", "x1", "qz-list", "kommentare", "thoughts", ""])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div class=prose>{}</div>", "<div class=wrap><main>{}</main></div>"])
def test_comments_under_any_name_are_dropped(name, article):
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG} {LONG}</p>"
    talk = f"<div class='{name}'><h3>What readers say</h3><div><p>{LONG}</p></div><div><p>{LONG}</p></div></div>"
    page = f"<html><body><nav><a href='/'>Home</a></nav>{article.format(text)}{talk}<footer>Us</footer></body></html>"
    assert H.main_text(page, MODEL) == f"Title\n{LONG}\n{LONG} {LONG}"


def test_short_and_plain_pages_keep_their_text():
    assert H.main_text("Just a plain text\nwithout tags, 1 < 2.", MODEL) == "Just a plain text without tags, 1 < 2."
    assert H.main_text("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div><p>Short.</p></div></body></html>", MODEL) == "Short."
    assert H.main_text("<div><p>Short.</p></div>", MODEL) == "Short."


def test_text_after_a_self_closed_drawing_is_kept():
    page = '<article><p>One <svg class="icon" title="a > b"/>two</p><svg/><p>three<svg><text>no</text></svg></p></article>'
    assert H.main_text(page, MODEL) == "One two\nthree"


def test_marginals_match_summing_over_all_states():
    elements, _ = H.parse("<div class=ad><p>x</p></div><article><b>y</b><ul><li>z</ul></article>")
    none = (0.0,) * len(H.STATES)
    own = [[sum(MODEL.shown.get(e, none)[s] for e in H.evidence(x)) for s in H.STATES] for x in elements]
    total, inside = 0.0, [0.0] * len(elements)
    for states in product(H.STATES, repeat=len(elements)):
        weight = exp(sum(w[s] for s, w in zip(states, own)) + sum(
            MODEL.together[x.distinct][states[x.parent]][s] for x, s in zip(elements[1:], states[1:])
        ))
        total += weight
        inside = [a + weight * (s == H.ARTICLE) for a, s in zip(inside, states)]
    assert MODEL.marginals(elements) == pytest.approx([x / total for x in inside])


def test_labelled_pages_held_out_of_training():
    pages = list(labelled_pages())
    wrong = all_texts = 0
    for fold in range(4):
        model = H.train(p for k, p in enumerate(pages) if k % 4 != fold)
        for page in pages[fold::4]:
            elements, _ = H.parse(page)
            states = [False]
            for x in elements[1:]:
                states.append(x.main if x.main is not None else states[x.parent])
            for x, state, p in zip(elements, states, model.marginals(elements)):
                all_texts += 1
                wrong += (p > 0.5) != state
    assert wrong / all_texts < 0.1


def test_very_deep_and_broken_pages_end():
    deep = "<div>" * 20000 + "<article>text"
    assert H.main_text(deep, MODEL) == "text"
    H.main_text('<p class="' * 3000, MODEL)
    H.main_text("<" * 30000, MODEL)


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<script " * 130_000, "<b>" + "<span>x</b></i>" * 70_000, "<b><div>" + "<span></b>" * 100_000,
    "<p>x" * 250_000, "<!-" * 300_000, "<td>" * 250_000,
])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    start = perf_counter()
    H.main_text(page, MODEL)
    assert perf_counter() - start < 40
