"""Labelled web pages to train text extraction on.

The pages are invented for training. Each layout marks its main text with ``data-main="1"`` and
parts of the main element that do not belong to it with ``data-main="0"``; elements inherit the mark
of what they stand in. Layouts are filled with random words in several lengths, once with the
sectioning elements of HTML 5 and once with plain ones, as older pages have them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

MENU = "<ul>" + "<li><a href='/x'>{word}</a></li>" * 5 + "</ul>"
TEXT = "<h1>{line}</h1><p>{text}</p><p>{text}</p><p>{line}</p><h2>{line}</h2><p>{text}</p>"
LAYOUTS = (
    # A news article between menu, advert and footer
    f"<nav>{MENU}</nav><div class='ad'>{{line}}</div><article data-main='1'>{TEXT}</article><footer>&copy; {{line}}</footer>",
    # An article of one short paragraph
    f"<nav>{MENU}</nav><div class='advert'>{{text}}</div><article data-main='1'><h1>{{line}}</h1><p>{{line}}</p></article><footer>{{text}}</footer>",
    # A blog post with sidebar and reader comments
    f"<header class='site-header'><a href='/'>{{word}}</a>{MENU}</header><main><article data-main='1'>{TEXT}<ul><li>{{line}}</li><li>{{line}}</li></ul></article>"
    "<section class='comments' id='comments'><h3>{word}</h3><div class='comment'><p>{text}</p></div><div class='comment'><p>{line}</p></div>"
    "<form><label>{word}</label><textarea></textarea><button>{word}</button></form></section></main>"
    f"<aside class='sidebar'><h3>{{word}}</h3><p>{{text}}</p>{MENU}</aside><footer><p>{{line}}</p></footer>",
    # Comments, sharing links and adverts inside the article element
    f"<div class='cookie-notice'><p>{{text}}</p><button>{{word}}</button></div><article data-main='1'>{TEXT}<div class='share' data-main='0'><a href='/s'>{{word}}</a></div>"
    "<div class='sponsored' data-main='0'><p>{text}</p></div><p>{text}</p><div class='comment-list' data-main='0'><p>{text}</p><p>{line}</p></div></article>",
    # A page built from plain divisions only
    f"<div class='menu'>{MENU}</div><div class='content' data-main='1'>{TEXT}<blockquote>{{text}}</blockquote></div>"
    f"<div class='related'><h3>{{word}}</h3>{MENU}</div><div class='footer'>{{line}}</div>",
    # Main text without any telling name
    f"<div>{MENU}</div><div data-main='1'>{TEXT}<p>{{text}}</p></div><div><a href='/a'>{{line}}</a> <a href='/b'>{{word}}</a></div>",
    # A shop or help page with tables and forms
    "<header><form class='search'><input><button>{word}</button></form></header><main data-main='1'><h1>{line}</h1><p>{text}</p>"
    "<table><tr><td>{line}</td><td>{word}</td></tr></table><form class='newsletter' data-main='0'><p>{line}</p><button>{word}</button></form><p>{text}</p></main>"
    "<footer class='legal'><p>{text}</p></footer>",
)
PLAIN = {"article": "div", "main": "div", "nav": "div class='nav'", "aside": "div", "header": "div", "footer": "div class='footer'", "section": "div"}


def labelled_pages(copies: int = 6, seed: int = 3) -> Iterator[str]:
    """Every layout with new words and lengths ``copies`` times, half of them in plain elements."""
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(n))
    fill = {
        "{word}": lambda: words(draw.randint(1, 2)),
        "{line}": lambda: words(draw.randint(2, 12)).capitalize() + ".",
        "{text}": lambda: ", ".join(words(draw.randint(3, 12)) for _ in range(draw.randint(1, 12))) + ".",
    }
    for copy in range(copies):
        for layout in LAYOUTS:
            page = re.sub(r"\{\w+\}", lambda m: fill[m.group()](), layout)
            if copy % 2:
                page = re.sub(r"<(/?)(\w+)", lambda m: f"<{m[1]}{(PLAIN.get(m[2], m[2]).split()[0] if m[1] else PLAIN.get(m[2], m[2]))}", page)
                page = re.sub(r"(<div class='\w+') class='", r"\1 id='", page)
            yield f"<html><head><title>{words(3)}</title></head><body>{page}</body></html>"
