"""Labelled training pages: made-up layouts whose parts are known to be article or not."""

from __future__ import annotations

import random

#: Class names that sites give to the parts of a page.
ARTICLE_NAMES = ["article", "content", "post", "entry", "story", "main", "body", "text"]
#: Class names of frames, which hold articles and other parts alike.
FRAME_NAMES = ["page", "container", "wrap", "wrapper", "row", "col", "inner", "site", "primary", "left", "center"]
OTHER_NAMES = {
    "menu": ["nav", "menu", "navbar", "breadcrumb", "toc"],
    "header": ["header", "masthead", "top", "logo", "branding"],
    "footer": ["footer", "bottom", "copyright", "legal"],
    "sidebar": ["sidebar", "aside", "widget", "related", "recommended", "tags"],
    "notice": ["notice", "cookie", "banner", "consent", "popup", "alert"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo"],
    "form": ["form", "newsletter", "subscribe", "search", "login", "signup"],
    "comments": ["comments", "comment", "reply", "replies", "discussion"],
    "share": ["share", "social", "buttons"],
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}


class _Page:
    """Builds one page and keeps the label of each text in page order."""

    def __init__(self, rng: random.Random):
        self.rng, self.labels = rng, []

    def words(self, low: int, high: int) -> str:
        made = ["".join(self.rng.choices("abdeghilmnorstu", k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(low, high))]
        return " ".join(made)

    def block(self, tag: str, text: str, kept: bool) -> str:
        self.labels.append(int(kept))
        return f"<{tag}>{text}</{tag}>"

    def sentence(self, low: int, high: int) -> str:
        return self.words(low, high).capitalize() + self.rng.choice([".", ".", ".", "!", "?", ""])

    def other(self, kind: str) -> str:
        """A part that isn't article, sometimes only known by its tag or only by its class."""
        rng, name = self.rng, self.rng.choice(OTHER_NAMES[kind])
        tag = _TAGS.get(kind, "div") if rng.random() < 0.6 else "div"
        mark = "" if tag in ("nav", "footer", "aside", "form", "header") and rng.random() < 0.5 else f' {rng.choice(["class", "id"])}="{name}"'
        if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
            items = "".join(self.block("li", f'<a href="/x">{self.words(1, 4)}</a>', False) for _ in range(rng.randint(1, 7)))
            inside = f"<ul>{items}</ul>"
        elif kind == "comments":
            inside = "".join(self.block("p", self.sentence(2, 60), False) for _ in range(rng.randint(1, 4)))
        elif rng.random() < 0.5:
            self.labels.append(0)
            return f"<{tag}{mark}>{rng.choice(['', '&copy; '])}{self.sentence(1, 30)}</{tag}>"
        else:
            inside = "".join(self.block("p", self.sentence(1, 40), False) for _ in range(rng.randint(1, 3)))
        return f"<{tag}{mark}>{inside}</{tag}>"

    def article(self) -> str:
        rng = self.rng
        parts = [self.block("h1", self.words(1, 12), True)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.72:
                parts.append(self.block("p", self.sentence(1, 120), True))
            elif kind < 0.8:
                parts.append(self.block(rng.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), self.words(1, 15), True))
            elif kind < 0.88:
                parts.append("<ul>" + "".join(self.block("li", self.sentence(1, 20), True) for _ in range(rng.randint(1, 5))) + "</ul>")
            else:
                parts.append(self.other(rng.choice(["advert", "share", "form", "notice", "sidebar", "comments"])))
        tag = rng.choice(["article", "article", "main", "div", "div", "div", "section"])
        if tag in ("article", "main") and rng.random() < 0.6:
            mark = ""
        elif tag == "div" and rng.random() < 0.7:
            mark = self.plain_mark()
        else:
            mark = f' class="{rng.choice(ARTICLE_NAMES)}"'
        return f"<{tag}{mark}>{''.join(parts)}</{tag}>"

    def plain_mark(self) -> str:
        """No name, or one that says nothing about the part: a word for a frame, or a made-up one."""
        name = self.rng.choice(["", "", self.words(1, 1), self.words(1, 1), self.rng.choice(FRAME_NAMES)])
        return name and f' {self.rng.choice(["class", "id"])}="{name}"'

    def framed(self, parts: list[str]) -> str:
        """The parts in order, some neighbours in frames that say nothing about them."""
        for _ in range(self.rng.randint(0, 3)):
            first = self.rng.randrange(len(parts))
            last = self.rng.randint(first + 1, len(parts))
            parts = [*parts[:first], f"<div{self.plain_mark()}>{''.join(parts[first:last])}</div>", *parts[last:]]
        return "".join(parts)


def labelled_pages(n: int, seed: int = 3) -> list[tuple[str, list[int]]]:
    """``n`` pages with the label of each block of text: 1 for the article, 0 for the rest."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        page = _Page(rng)
        before = rng.choices(["menu", "header", "notice", "advert", "form"], k=rng.randint(0, 4))
        after = rng.choices(["comments", "sidebar", "advert", "form", "footer", "notice"], k=rng.randint(0, 4))
        parts = [page.other(k) for k in before] + [page.article()] + [page.other(k) for k in after]
        pages.append((f"<html><head><title>{page.words(1, 9)}</title></head><body>{page.framed(parts)}</body></html>", page.labels))
    return pages
