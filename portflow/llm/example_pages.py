"""Labelled web pages for training: invented texts in the common layouts of sites."""

from __future__ import annotations

import random
from collections.abc import Iterator

#: What surrounds main text, by the tag and the class names that sites use for it.
_MAIN = [("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article body"), ("div", "entry content"), ("div", "post text"), ("section", "story"), ("div", "main text")]
_AROUND = {
    "menu": [("nav", ""), ("div", "nav"), ("ul", "menu"), ("div", "navbar navigation"), ("div", "breadcrumb breadcrumbs"), ("nav", "toc")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead top"), ("div", "banner logo"), ("header", "site header")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "bottom copyright legal"), ("footer", "site footer")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "widget related"), ("aside", "recommended trending"), ("div", "side more")],
    "notice": [("div", "cookie consent"), ("div", "notice"), ("div", "alert gdpr privacy"), ("dialog", "popup modal"), ("div", "newsletter subscribe signup"), ("noscript", "")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert advertisement"), ("aside", "sponsored promo"), ("div", "banner ad"), ("section", "sponsor promotion")],
    "form": [("form", ""), ("form", "search"), ("div", "login form"), ("form", "contact")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment list"), ("ol", "comment thread"), ("div", "discussion replies reply"), ("section", "reader responses respond"), ("div", "disqus")],
    "share": [("div", "share social"), ("ul", "tags"), ("div", "author bio"), ("div", "meta")],
}
_FIRST, _INSIDE, _LAST = ("menu", "header", "notice", "advert", "form"), ("advert", "share", "sidebar", "comments", "notice", "form"), ("comments", "sidebar", "advert", "form", "notice", "footer")


def example_pages(count: int = 500, seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """Pages as html, each with the texts of the blocks that are its main text."""
    rnd = random.Random(seed)
    for _ in range(count):
        main: set[str] = set()
        body = [_part(rnd, kind) for kind in rnd.sample(_FIRST, rnd.randint(1, 4))]
        tag, names = rnd.choice(_MAIN)
        blocks = []
        for i in range(rnd.choice([0, 1, 1, 2, 3, 5, 8, 14])):
            kind = "p" if i or rnd.random() < 0.3 else rnd.choice(["h1", "h1", "h2"])
            kind = rnd.choice(["p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"]) if i else kind
            text = _text(rnd, rnd.choice([2, 6, 12, 30, 80, 200]), rnd.random() < 0.85)
            main.add(text)
            inner = f"<b>{text}<br>" if rnd.random() < 0.2 else text
            blocks.append(f"<{kind}>{inner}" + rnd.choice([f"</{kind}>", f"</{kind}>", "" if kind == "p" else f"</{kind}>"]))
            if rnd.random() < 0.08:
                blocks.append(_part(rnd, rnd.choice(_INSIDE)))
        if rnd.random() < 0.15:
            blocks.append(_part(rnd, "comments"))
        body.append(_open(tag, names, rnd) + "".join(blocks) + f"</{tag}>")
        body += [_part(rnd, kind) for kind in rnd.sample(_LAST, rnd.randint(1, 4))]
        if rnd.random() < 0.4:
            body = [_open("div", rnd.choice(["", "wrapper", "page container", "site"]), rnd), *body, "</div>"]
        yield f"<html><head><title>{_text(rnd, 8, False)}</title></head><body>{''.join(body)}</body></html>", main


def _text(rnd: random.Random, words: int, ended: bool) -> str:
    word = lambda: "".join(rnd.choice("bcdfghklmnprstvwz") + rnd.choice("aeiouéäó") for _ in range(rnd.randint(1, 4)))
    return " ".join(word() for _ in range(rnd.randint(max(1, words // 2), words))).capitalize() + "." * ended


def _open(tag: str, names: str, rnd: random.Random) -> str:
    if not names:
        return f"<{tag}>"
    joined = rnd.choice([" ", "-", "_"]).join(names.split())
    return f'<{tag} {rnd.choice(["class", "class", "id"])}="{joined}">'


def _part(rnd: random.Random, kind: str) -> str:
    """A part of a page that is not main text."""
    tag, names = rnd.choice(_AROUND[kind])
    if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rnd.random() < 0.5:
        inner = "".join(f'<li><a href="/">{_text(rnd, 3, False)}</a></li>' for _ in range(rnd.randint(2, 7)))
        inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
    elif kind == "footer":
        inner = f"&copy; {_text(rnd, 4, False)} &middot; {_text(rnd, 12, True)}"
    elif kind == "form":
        inner = f"<label>{_text(rnd, 3, False)}</label><input name=q><button>{_text(rnd, 2, False)}</button>"
    else:
        block = rnd.choice(["p", "div", "li" if tag == "ol" else "p", "span"])
        many = rnd.randint(1, 6) if kind == "comments" else rnd.randint(1, 2)
        inner = "".join(f"<{block}>{_text(rnd, rnd.choice([4, 12, 40]), True)}</{block}>" for _ in range(many))
    return _open(tag, names, rnd) + inner + f"</{tag}>"
