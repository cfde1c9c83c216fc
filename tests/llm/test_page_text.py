"""Main text of pages: layouts filled with other words, and broken or odd markup."""

from __future__ import annotations

import pytest

from starlathe.llm.labelled_pages import labelled_pages
from starlathe.llm.page_text import BlockLabeler, extract_main_text, main_text, page_blocks, trained_labeler

ARTICLE = ("<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>A first\n  paragraph, with <b>bold</b> words &lt;here&gt;."
           "<p>Another one that ends<br>after a break.</article><footer>&copy; someone</footer>")
TEXT = "Title & more\nA first paragraph, with bold words <here>.\nAnother one that ends after a break."


def test_articles_of_pages_not_learnt_from():
    pages = [page_blocks(html) for html in labelled_pages(copies=10, seed=77)]
    right = sum(trained_labeler().label(p) == [int(b.main) for b in p] for p in pages)
    assert right >= 0.97 * len(pages)


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<html></html>", ""), (ARTICLE, TEXT), (ARTICLE.upper().replace("&AMP;", "&amp;").replace("&LT;", "&lt;").replace("&GT;", "&gt;"), TEXT.upper()),
    ("<script>var t='</p><article>words</article>';</script><style>p{}</style>" + ARTICLE, TEXT),
    (ARTICLE.replace("<p>Another", "<!-- <p>hidden</p> --><p>Another"), TEXT),
    (ARTICLE.replace("<footer>", "<form><p>Your name</p></form><section class='comments'><p>I do not agree with this at all.</p></section><footer>"), TEXT),
    ("<article><p>Here 1 < 2 and 3 <4, which is right.</p><p title='a > b'>More of it follows here.", "Here 1 < 2 and 3 <4, which is right.\nMore of it follows here."),
    ("<nav><button>Menu</nav>" + ARTICLE, TEXT), ("<nav><select><option>One<option>Two</nav><div><svg><g><path></div>" + ARTICLE, TEXT),
    (ARTICLE.replace("with ", "<button><div>Copy</div></button>with <svg><title>Icon</title><g><text>A</text></g></svg>"), TEXT),
    (ARTICLE.replace("bold</b>", "bold</b> <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math>"), TEXT.replace("bold", "bold x=2")),
    (ARTICLE.replace("<b>", "<span data-id='1' class='share menu'>").replace("</b>", "</span>"), TEXT),
    (ARTICLE.replace("<b>", "<a href='/data-policy' class='comments'>").replace("</b>", "</a>"), TEXT),
    (ARTICLE.replace("<b>", "<em data-main class='footer'>").replace("</b>", ""), TEXT),
])
def test_markup(html, text):
    assert main_text(html, trained_labeler()) == text


def test_best_labels_equal_trying_all_rows():
    from itertools import product
    labeler = trained_labeler()
    for page in [page_blocks(html)[:9] for html in labelled_pages(copies=2, seed=3)]:
        def score(row):
            return (labeler.first[row[0]] + sum(labeler.steps[a, b] for a, b in zip(row, row[1:]))
                    + sum(labeler.weights.get(f, 0) for b, label in zip(page, row) if label for f in b.features))
        assert score(labeler.label(page)) == pytest.approx(max(map(score, product((0, 1), repeat=len(page)))))


def test_training_raises_the_likelihood_of_its_labels():
    pages = [page_blocks(html) for html in labelled_pages(copies=1)]
    wrong = lambda labeler: sum(a != b.main for p in pages for a, b in zip(labeler.label(p), p))
    assert wrong(BlockLabeler.train(pages, rounds=200)) < wrong(BlockLabeler.train(pages, rounds=1))


def test_every_row_gives_one(spark):
    rows = [(1, "u", ARTICLE, 3), (1, "u", ARTICLE, 3), (None, None, None, None), (2, None, "<p>" * 20000 + "x" * 100000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract_main_text(pages, trained_labeler()).collect()
    assert len(got) == 4 and all(r.n_chars == len(r.text) for r in got) and sum(r.text == TEXT for r in got) == 2
    assert extract_main_text(pages.limit(0), trained_labeler()).count() == 0
