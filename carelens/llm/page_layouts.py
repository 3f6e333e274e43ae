"""Made-up page layouts with known main text, from which the extraction model learns."""

from __future__ import annotations

from random import Random

#: Names that site builders give to the parts of a page.
MAIN_NAMES = ["content", "article", "post", "entry", "story", "main", "text", "body"]
SIDE_NAMES = {
    "nav": ["nav", "menu", "breadcrumb", "navbar"],
    "header": ["header", "masthead", "topbar", "logo"],
    "footer": ["footer", "copyright", "bottom", "legal"],
    "aside": ["sidebar", "related", "widget", "trending"],
    "form": ["form", "search", "newsletter", "subscribe", "login"],
    "notice": ["cookie", "consent", "notice", "banner", "popup"],
    "advert": ["ad", "ads", "advert", "sponsor", "promo"],
    "comments": ["comments", "comment", "replies", "discussion"],
    "share": ["share", "social", "tags", "author"],
}


def _words(rng: Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorstlh", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!"])


def _links(rng: Random) -> str:
    return "<ul>" + "".join(f"<li><a href='#'>{_words(rng, 1, 3)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"


def _side(rng: Random, kind: str) -> str:
    """A part that isn't main text; it may look like prose, as adverts and comments do."""
    plain = kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
    tag = kind if plain else rng.choice(["div", "div", "section", "ul" if kind == "nav" else "div"])
    name = f" class='{rng.choice(SIDE_NAMES[kind])}'" if not plain or rng.random() < 0.3 else ""
    if kind == "nav" or (kind in ("header", "aside", "footer", "share") and rng.random() < 0.5):
        inside = _links(rng)
    elif kind == "comments":
        inside = "".join(f"<div><p>{_words(rng, 3, 60)}</p></div>" for _ in range(rng.randint(1, 6)))
    elif kind == "form":
        inside = f"<label>{_words(rng, 1, 4)}</label><input><p>{_words(rng, 2, 12)}</p>"
    else:
        inside = "".join(rng.choice(["{}", "<p>{}</p>"]).format(_words(rng, 2, 45)) for _ in range(rng.randint(1, 2)))
    return f"<{tag}{name} data-main='0'>{inside}</{tag}>"


def _main(rng: Random) -> str:
    tag = rng.choice(["article", "main", "div", "div", "section"])
    name = f" class='{rng.choice(MAIN_NAMES)}'" if tag in ("div", "section") or rng.random() < 0.3 else ""
    parts = [f"<h1>{_words(rng, 2, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.8:
            parts.append(f"<p>{_words(rng, 1, rng.choice([6, 40, 120]))}</p>")
        elif kind < 0.86:
            parts.append(f"<h2>{_words(rng, 1, 7)}</h2>")
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.96:
            parts.append(f"<blockquote><p>{_words(rng, 5, 40)}</p></blockquote>")
        else:
            parts.append(_side(rng, rng.choice(["advert", "share", "form", "aside"])))
    return f"<{tag}{name} data-main='1'>{''.join(parts)}</{tag}>"


def made_pages(count: int, seed: int = 5) -> list[str]:
    """Pages in which ``data-main`` says of a part and all below it, up to the next such mark, whether it is main text."""
    rng = Random(seed)
    pages = []
    for _ in range(count):
        before = [_side(rng, kind) for kind in ("notice", "header", "nav", "advert") if rng.random() < 0.6]
        after = [_side(rng, kind) for kind in ("share", "comments", "aside", "form", "advert", "footer") if rng.random() < 0.5]
        inside = "".join([*before, _main(rng), *after])
        for _ in range(rng.choice([0, 0, 1, 2])):
            inside = f"<div class='{rng.choice(['wrapper', 'container', 'page', 'row'])}'>{inside}</div>"
        pages.append(f"<html><body>{inside}</body></html>")
    return pages
