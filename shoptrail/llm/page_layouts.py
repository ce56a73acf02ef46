"""Labelled page layouts that the main-text model learns from.

Web pages come without labels, so layouts are composed by rule from the parts that
sites are made of, in changing order, nesting and naming. The text in them is
filler; only its amount and shape matter to the model.
"""

from __future__ import annotations

import random

#: Names that sites give to elements with the article, and to those around it.
CONTENT_NAMES = ["article", "content", "post", "entry", "story", "main", "body", "text", "page"]
OTHER_NAMES = {
    "menu": ["nav", "menu", "navbar", "breadcrumb", "topbar", "tabs"],
    "head": ["header", "masthead", "banner", "branding", "logo"],
    "foot": ["footer", "copyright", "legal", "bottom", "colophon"],
    "side": ["sidebar", "aside", "related", "widget", "recommended", "popular"],
    "notice": ["cookie", "notice", "consent", "alert", "popup", "modal", "newsletter"],
    "advert": ["ad", "ads", "advert", "sponsor", "promo", "advertisement"],
    "form": ["form", "search", "login", "subscribe", "signup"],
    "comments": ["comments", "comment", "replies", "discussion", "respond", "disqus"],
    "share": ["share", "social", "tags", "meta", "byline", "toolbar"],
}
_TAGS = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form", "comments": "section"}


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(w + rng.choice([""] * 8 + [",", "."]) for w in words).capitalize() + rng.choice([".", ".", ""])


def _any_name(rng: random.Random, usual: str) -> str:
    """A name that says what the element is, says nothing, or says something else; or none."""
    every = CONTENT_NAMES + [name for names in OTHER_NAMES.values() for name in names]
    return rng.choices([usual, "", f' class="{rng.choice("cjsx")}{rng.randrange(9999)}"', f' class="{rng.choice(every)}"'], [35, 30, 20, 15])[0]


def _part(rng: random.Random, kind: str, unclear: bool = False) -> str:
    tag = _TAGS.get(kind, "div") if rng.random() < 0.6 else rng.choice(["div", "section"])
    name = f' {rng.choice(["class", "id"])}="{rng.choice(OTHER_NAMES[kind])}{rng.choice(["", "-1", " box"])}"'
    if tag in ("nav", "footer", "header", "aside", "form") and rng.random() < 0.5:
        name = ""
    if unclear and (tag not in ("div", "section") or kind not in ("notice", "advert")):
        name = _any_name(rng, name)
    if kind in ("menu", "side", "share") and rng.random() < 0.8:
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 6)}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><p>{_words(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 8)))
    elif kind == "form":
        inner = f'<label>{_words(rng, 1, 5)}</label><input name="q"><button>{_words(rng, 1, 2)}</button>'
    else:
        text = _words(rng, 1, 40)
        inner = rng.choice([text, f"<p>{text}</p>", f'<p>{text} <a href="/y">{_words(rng, 1, 4)}</a></p>'])
    return f'<{tag}{' data-main="0"' * unclear}{name}>{inner}</{tag}>'


def _article(rng: random.Random, unclear: bool = False) -> str:
    """Main text; parts that do not belong to it may stand inside. An unclear one may lack an element of its own."""
    blocks = [f"<h1>{_words(rng, 1, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 3, 5, 8, 20, 40])):
        blocks.append(rng.choices([
            f"<p>{_words(rng, 1, 120)}</p>",
            f"<p><b>{_words(rng, 1, 60)}<br>",
            f'<p>{_words(rng, 5, 80)} <a href="/z">{_words(rng, 1, 5)}</a> {_words(rng, 2, 30)}</p>',
            f"<h2>{_words(rng, 1, 9)}</h2>",
            "<ul>" + "".join(f"<li>{_words(rng, 2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
            f"<blockquote><p>{_words(rng, 5, 60)}</p></blockquote>",
            f"<pre>{_words(rng, 5, 60)}</pre>"], [12, 2, 3, 2, 1, 1, 1])[0])
    size = rng.random() if unclear else 1
    if size < 0.03:
        blocks += [f"<p>{_words(rng, 5, 40)}</p>" for _ in range(400)]
    elif size < 0.15:
        blocks = [f"<{tag}>{_words(rng, 1, 5)}" for tag in rng.choice([["h1", "p"], ["h1", "p", "p"], ["p", "p"], ["p"]])]
        blocks = [b + "</h1>" * b.startswith("<h1") for b in blocks]
    elif size < 0.3:
        # One very long paragraph, maybe of words without marks between them.
        long = _words(rng, 200, 2500)
        blocks[1:] = [f"<p>{rng.choice([long, long.replace(',', '').replace('.', '')])}</p>"]
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        name = rng.choice(OTHER_NAMES[rng.choice(["advert", "share", "side"])])
        blocks.insert(rng.randint(1, len(blocks)), f'<div data-main="0" class="{name}">{_words(rng, 1, 25)}</div>')
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    name = f' {rng.choice(["class", "id"])}="{rng.choice(CONTENT_NAMES)}{rng.choice(["", "-1", " wide"])}"' if tag != "article" or rng.random() < 0.5 else ""
    if unclear:
        tag, name = rng.choice([tag, "div", "td", ""]), _any_name(rng, name)
    text = "".join(blocks)
    return f'<{tag} data-main="1"{name}>{text}</{tag}>' if tag else text


def labelled_page(seed: int, unclear: bool = False) -> str:
    """A page whose article carries ``data-main="1"``; what does not belong to it, inside, ``data-main="0"``.

    In an unclear page, names are often missing, random or misleading, and the article
    may stand directly among the other parts.
    """
    rng = random.Random(seed)
    before = [k for k in ("head", "menu", "notice", "advert", "share", "form", "side") if rng.random() < 0.45]
    after = [k for k in ("share", "comments", "side", "advert", "foot", "notice", "form") if rng.random() < 0.45]
    rng.shuffle(before)
    article = _article(rng, unclear)
    inner = "".join(_part(rng, k, unclear) for k in before) + article + "".join(_part(rng, k, unclear) for k in after)
    main = ' data-main="1"' * (not article.startswith(('<article data', '<main data', '<div data', '<section data', '<td data')))
    for _ in range(rng.choice([0, 0, 1, 2])):
        name = f' class="{rng.choice(["wrapper", "container", "site", "row"])}"'
        inner, main = f"<div{main}{_any_name(rng, name) if unclear else name}>{inner}</div>", ""
    return f"<html><head><title>{_words(rng, 2, 8)}</title></head><body{main}>{inner}</body></html>"
