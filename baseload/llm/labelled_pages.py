"""A small synthetic training set for the default block classifier.

Pages combine common web page sections, each hand-labelled as article or boilerplate, in typical
layouts and with varying lengths. The classifier only uses counts and structure, so the text is
filler. To train on your own labelled pages, pass them to `main_text.train_block_tree`.
"""

from __future__ import annotations

from itertools import count
from random import Random

NUM_PAGES = 800

# Markup options for each page section: (semantic tag, CSS class for a plain div).
PAGE_SECTIONS = {
    "article": ("article", "post"),
    "menu": ("nav", "menu"),
    "header": ("header", "masthead"),
    "footer": ("footer", "site-footer"),
    "sidebar": ("aside", "sidebar"),
    "advert": ("aside", "ad"),
    "notice": ("dialog", "cookie-notice"),
    "form": ("form", "newsletter"),
    "related": ("aside", "related"),
    "comments": ("aside", "comments"),
}


def generate_labelled_pages(
    num_pages: int = NUM_PAGES, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic (HTML, main text) pairs."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(num_pages)]


class _PageGenerator:
    """Generates a page in one of four markup styles and records its article blocks."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["elements", "classes", "boxes", "flat"])
        self._is_marked = self._style in ("elements", "classes")
        self._serial = count()
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._random.random() < 0.1:
            return self._article(), "\n".join(self._main_text)
        site_tag = self._random.choice(["div", "p", "h1"])
        site_name = self._words(1, 3) if self._is_marked else self._link(1, 3)
        before_article = self._some(
            self._part("notice", f"<p>{self._words(8, 40)}. {self._link(1, 3)}</p>"),
            self._part(
                "header",
                f"<{site_tag}>{site_name}</{site_tag}><p>{self._words(2, 8)}</p>",
            ),
            self._part("menu", self._links(1, 2)),
            self._advert(),
        )
        after_article = self._some(
            self._related(), self._comments(), self._form(), self._advert()
        )
        about = f"<h3>{self._words(1, 3)}</h3>{self._aside_text(6)}"
        columns = [
            self._wrapped(self._article() + after_article),
            self._some(self._part("sidebar", about + self._links(1, 6))),
        ]
        self._random.shuffle(columns)
        legal_notice = self._random.choice(["{}.", "<p>{}.</p>"]).format(
            self._words(3, 25)
        )
        footer = self._part("footer", self._some(self._links(1, 2)) + legal_notice)
        html = f"<html><body>{before_article}{''.join(columns)}{self._some(footer)}</body></html>"
        return html, "\n".join(self._main_text)

    def _article(self) -> str:
        title = self._content("h1", self._words(1, 14) + self._some("."))
        if self._is_marked and self._random.random() < 0.3:
            title = title.replace("<h1>", '<h1><a href="/">').replace(
                "</h1>", "</a></h1>"
            )
        paragraph_tag = self._random.choice(["p"] * 5 + ["div"])
        body = [self._paragraph(paragraph_tag, 30)]
        for _ in range(self._random.choice([0, 1, 3, 6, 10, 16])):
            body.append(
                self._random.choice([self._paragraph, self._paragraph, self._inset])(
                    paragraph_tag
                )
            )
        body_html = self._wrapped("".join(body))
        if self._random.random() < 0.3 and self._is_marked and "href" not in title:
            return title + self._part("article", body_html)
        return self._part("article", title + body_html)

    def _paragraph(self, tag: str, min_words: int = 1) -> str:
        min_words = 1 if self._is_marked else min_words
        words = self._words(
            min_words, min_words + self._random.choice([3, 15, 60, 200])
        )
        if self._random.random() < 0.7:
            return self._content(tag, words + self._random.choice(["."] * 5 + [""]))
        link_text = self._words(1, 6)
        self._main_text.append(f"{words} {link_text}.")
        return f'<{tag}>{words} <a href="/">{link_text}</a>.</{tag}>'

    def _inset(self, paragraph_tag: str) -> str:
        """Generate an in-article subsection, quote, list, table, advert or set of related links."""
        kind = self._random.choice(
            ["h2", "h2", "blockquote", "li", "td", "advert", "related"]
        )
        if kind == "related" or (kind == "advert" and not self._is_marked):
            return self._part("related", self._links(2, 9))
        if kind == "advert":
            return self._advert()
        if kind in ("li", "td"):
            items = "".join(self._content(kind, self._words(1, 12)) for _ in range(3))
            return (
                f"<ul>{items}</ul>"
                if kind == "li"
                else f"<table><tr>{items}</tr></table>"
            )
        heading = self._content(kind, self._words(1, 8 if kind == "h2" else 40))
        return self._wrapped(heading + self._paragraph(paragraph_tag))

    def _comments(self) -> str:
        comments = (
            f"<div><div>{self._link(1, 2)} {self._words(1, 4)}</div>{self._aside_text(3)}</div>"
            for _ in range(self._random.randint(1, 5))
        )
        return self._part(
            "comments", f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"
        )

    def _aside_text(self, min_words: int) -> str:
        return (
            f"<p>{self._words(min_words, self._random.choice([20, 20, 50, 150]))}.</p>"
        )

    def _related(self) -> str:
        return self._part(
            "related", f"<h3>{self._words(1, 3)}</h3>{self._links(3, 10)}"
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._random.choice([self._link, self._words])(2, 20) + "."
        )

    def _form(self) -> str:
        return self._part(
            "form", f"<p>{self._words(4, 20)}.</p><label>{self._words(1, 3)}</label>"
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, css_class = PAGE_SECTIONS[section]
        if self._style == "flat":
            return f"{inner_html}<hr>"
        if self._style == "elements":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{css_class if self._style == "classes" else "box"}">{inner_html}</div>'

    def _wrapped(self, inner_html: str) -> str:
        is_wrapped = self._style != "flat" and self._random.random() < 0.4
        return f"<div>{inner_html}</div>" if is_wrapped else inner_html

    def _content(self, tag: str, text: str) -> str:
        self._main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._random.randint(2, 6))
        ]
        if self._random.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return f"text{next(self._serial)}" + " word" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._random.random() < 0.6)
