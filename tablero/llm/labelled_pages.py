"""Invented web pages whose blocks are labelled as main text or not, to train the extractor on.

Pages are put together by rule from the usual parts of a site, each in several
spellings of markup, so that no part is known by one tag or class name alone.
"""

from __future__ import annotations

import random

ARTICLES = ["<article>", '<article class="post">', '<div class="article content">', '<main><div class="entry text">', '<div id="story" class="body">', "<main>"]
# Tags, then class names; each part of a page takes one of each, or a tag alone where that says enough.
FRAMES = {
    "menu": (["nav", "ul", "div"], ["nav menu", "navigation", "menu top", "breadcrumb", "navbar links"]),
    "header": (["header", "div"], ["header site", "masthead", "banner top", "logo"]),
    "advert": (["div", "aside"], ["ad", "ads", "advert", "sponsored", "promo", "advertisement"]),
    "notice": (["div", "section"], ["cookie notice", "consent", "newsletter", "popup modal", "alert notice"]),
    "sidebar": (["aside", "div"], ["sidebar", "related", "widget", "popular trending", "share social"]),
    "form": (["form", "div"], ["search form", "login form", "subscribe form", "contact form"]),
    "comments": (["section", "div", "ol"], ["comments", "comment list", "replies", "discussion comments"]),
    "footer": (["footer", "div"], ["footer", "copyright footer", "legal", "colophon"]),
}
PLAIN = {"nav", "header", "aside", "form", "footer"}
BEFORE, AFTER = ["menu", "header", "advert", "notice", "form"], ["advert", "sidebar", "form", "comments", "notice", "footer"]


def labelled_pages(count: int = 300, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """Pages with one label per block: whether it belongs to the main text."""
    return [_page(random.Random(f"{seed}-{number}")) for number in range(count)]


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeionrstlé", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _page(rng: random.Random) -> tuple[str, list[bool]]:
    parts, labels = ["<html><head><title>t</title></head><body>"], []
    for kind in rng.sample(BEFORE, rng.randint(0, 4)):
        _frame(rng, kind, parts, labels)
    opening = rng.choice(ARTICLES)
    parts.append(opening)
    for number in range(rng.randint(1, 9)):
        tag = "h1" if number == 0 and rng.random() < 0.8 else rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
        text = _words(rng, 1, 12) if tag[0] == "h" or rng.random() < 0.25 else _words(rng, 8, 90)
        text = f'<a href="/x">{text}</a>' if rng.random() < 0.05 else text
        parts.append(f"<{tag}>{text}{rng.choice(['.', '.', '', '!'])}</{tag}>")
        labels.append(True)
        if rng.random() < 0.08:
            _frame(rng, rng.choice(["advert", "notice", "sidebar", "form"]), parts, labels)
    inside = rng.random() < 0.15
    if inside:
        _frame(rng, "comments", parts, labels)
    parts += [f"</{tag[1:].split()[0].rstrip('>')}>" for tag in reversed(opening.replace("><", ">|<").split("|"))]
    for kind in AFTER:
        if rng.random() < 0.5 and not (inside and kind == "comments"):
            _frame(rng, kind, parts, labels)
    return "".join([*parts, "</body></html>"]), labels


def _frame(rng: random.Random, kind: str, parts: list[str], labels: list[bool]) -> None:
    tags, names = FRAMES[kind]
    tag = rng.choice(tags)
    named = "" if tag in PLAIN and rng.random() < 0.6 else f' class="{rng.choice(names)}"'
    parts.append(f"<{tag}{named}>")
    long = kind in ("comments", "advert", "notice", "footer") and rng.random() < 0.6
    for _ in range(rng.randint(1, 6)):
        text = (_words(rng, 4, 60) if long else _words(rng, 1, 6)) + rng.choice(["", ".", "."])
        text = f"© {text}" if kind == "footer" and rng.random() < 0.5 else text
        linked = kind in ("menu", "sidebar") and rng.random() < 0.8
        inner = "li" if tag in ("ul", "ol") or kind == "menu" else rng.choice(["p", "div", "li"])
        text = f'<a href="/x">{text}</a>' if linked else text
        bare = tag not in ("ul", "ol") and rng.random() < 0.3
        parts.append(f"{text}<hr>" if bare else f"<{inner}>{text}</{inner}>")
        labels.append(False)
    parts.append(f"</{tag}>")
