"""Example pages that the text extractor learns from.

Each page is invented and shows one common way to lay out an article among menus,
notices, adverts, forms and comments.  What lies inside an element with the attribute
``data-main`` belongs to the article, unless an element with ``data-other`` within
takes it out again.  Words in braces stand for text: see ``FILLINGS``.
"""

from __future__ import annotations

import random

LAYOUTS = (
    # Semantic elements throughout.
    """<html><body><header><a href="/">{name}</a><p>{short}</p></header><nav><ul>{links}</ul></nav>
    <article data-main><h1>{title}</h1><p>{long}</p><p>{tiny}</p><p>{long}</p><h2>{title}</h2><p>{short}</p><p>{long}</p></article>
    <aside><h3>{name}</h3><ul>{links}</ul></aside><footer>&copy; {name} &middot; {short}</footer></body></html>""",
    # An advert before the article, a note in the footer.
    """<html><body><nav><ul>{links}</ul></nav><div class="ad">{short}</div><article data-main><h1>{title}</h1><p><b>{short}<br>
    <p>{long}</p><p>{tiny}</p><p>{short}</p><p>{long}</p></article><footer>&copy; {name} &middot; {short}</footer></body></html>""",
    # Divisions named by class.
    """<html><body><div id="header"><div class="logo">{name}</div><div class="menu">{anchors}</div></div>
    <div class="cookie-notice"><p>{short}</p><button>{tiny}</button></div><div id="content" data-main><h1>{title}</h1><p>{long}</p>
    <p>{short}</p><div class="advert" data-other><p>{short}</p></div><p>{long}</p><p>{tiny}</p></div>
    <div class="sidebar"><h4>{name}</h4><p>{short}</p>{anchors}</div><div id="footer"><p>{short}</p></div></body></html>""",
    # A blog entry with reader comments and a form.
    """<html><body><div class="navbar"><ul>{links}</ul></div><main><div class="post-body" data-main><h1>{title}</h1><p>{long}</p>
    <ul><li>{short}</li><li>{tiny}</li><li>{short}</li></ul><blockquote>{short}</blockquote><p>{long}</p></div>
    <section class="comments"><h3>{name}</h3><div class="comment"><p>{short}</p></div><div class="comment"><p>{long}</p></div>
    <form><label>{name}</label><textarea></textarea><p>{tiny}</p></form></section></main><footer><p>{short}</p>{anchors}</footer></body></html>""",
    # Comments and related links inside the article element.
    """<html><body><header><nav>{anchors}</nav></header><main><article data-main><header><h1>{title}</h1></header><p>{short}</p><p>{long}</p>
    <aside data-other><p>{short}</p></aside><h2>{title}</h2><p>{long}</p><pre>{short}</pre><div class="related" data-other><h3>{name}</h3><ul>{links}</ul></div>
    <div id="comments" data-other><ol><li><p>{short}</p></li><li><p>{long}</p></li></ol></div></article></main>
    <div class="newsletter"><form><p>{short}</p><input><button>{tiny}</button></form></div><footer>{short}</footer></body></html>""",
    # No classes: only place and text tell.
    """<html><body><div>{anchors}</div><div data-main><h1>{title}</h1><p>{long}</p><p>{long}</p><p>{short}</p><p>{long}</p></div>
    <div>{anchors}</div><div>&copy; {name}</div></body></html>""",
    # A news page with notices and promotion around.
    """<html><body><div class="banner promo"><p>{short}</p></div><div role="navigation" class="breadcrumb">{anchors}</div>
    <section class="story article-text" data-main><h1>{title}</h1><h2>{short}</h2><p>{long}</p><figure><figcaption>{short}</figcaption></figure>
    <p>{long}</p><table><tr><td>{tiny}</td><td>{tiny}</td></tr><tr><td>{short}</td><td>{tiny}</td></tr></table><p>{long}</p></section>
    <div class="sponsored"><p>{long}</p></div><div class="share social">{anchors}</div><div class="popup consent"><p>{long}</p></div>
    <div class="copyright legal"><p>{short}</p></div></body></html>""",
    # A sign-in page and an index: nothing to keep.
    """<html><body><nav><ul>{links}</ul></nav><form><p>{short}</p><label>{tiny}</label><input><p>{tiny}</p></form><footer><p>{short}</p></footer></body></html>""",
    # One short paragraph.
    """<html><body><nav><ul>{links}</ul></nav><div class="ad">{short}</div><article data-main><h1>{tiny}</h1><p>{tiny}</p></article>
    <footer>&copy; {name} &middot; {short}</footer></body></html>""",
)

#: Fewest and most words of each kind of text, and whether it ends a sentence.
FILLINGS = {"long": (30, 120, True), "short": (5, 20, True), "tiny": (1, 3, True), "title": (3, 12, False), "name": (1, 3, False)}


def labelled_pages(copies: int = 12, seed: int = 5) -> list[str]:
    """Each layout ``copies`` times, filled with made-up words."""
    rng = random.Random(seed)

    def text(kind: str) -> str:
        least, most, sentence = FILLINGS[kind]
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 10))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + "." * sentence

    def fill(layout: str) -> str:
        anchors = lambda form: " ".join(form % text("name") for _ in range(rng.randint(3, 8)))
        layout = layout.replace("{links}", anchors('<li><a href="/">%s</a></li>')).replace("{anchors}", anchors('<a href="/">%s</a>'))
        for kind in FILLINGS:
            while "{" + kind + "}" in layout:
                layout = layout.replace("{" + kind + "}", text(kind), 1)
        return layout

    return [fill(layout) for _ in range(copies) for layout in LAYOUTS]
