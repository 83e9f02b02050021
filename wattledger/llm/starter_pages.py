"""Synthetic labelled pages for teams that have no training data of their own yet.

Pages contain filler words in common layouts, marked up with semantic elements, descriptive class names, or
no hints at all. The model uses only a page's structure and never its words, so the pages work for any language.
"""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.page_tree import CUE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar", "hidden")
_INSIDE_ARTICLE = ("advert", "sidebar", "sharing", "form", "notice", "menu", "hidden")
_AFTER_ARTICLE = (
    "sharing",
    "comments",
    "sidebar",
    "advert",
    "form",
    "footer",
    "notice",
)
# Without markup hints, only these sections can be distinguished from the article, by link density and position.
_OBVIOUS_BOILERPLATE = ("menu", "header", "sharing", "footer")


def generate_starter_pages(
    spark: SparkSession, n_pages: int = 400, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with their ``html`` and expected main ``text``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [generate_page(rng) for _ in range(n_pages)], "html string, text string"
    )


def generate_page(rng: random.Random) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    page = _PageGenerator(rng)
    body = page.article() if rng.random() < 0.95 else ""
    for _ in range(rng.choice((0, 0, 1, 1, 1, 2, 2, 3))):
        body = (
            page.parts(_BEFORE_ARTICLE, 0.3)
            + page.wrapped(body)
            + page.parts(_AFTER_ARTICLE, 0.3)
        )
    return (
        f"<html><head><title>{page.words(4)}</title></head><body>{body}</body></html>",
        "\n".join(page.main_blocks),
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.style = rng.choice(("semantic", "semantic", "named", "named", "plain"))
        self.paragraph_words = rng.choice((3, 12, 60, 150))
        self.main_blocks: list[str] = []

    def words(self, max_words: int) -> str:
        lengths = self.chance.choices(range(2, 9), k=self.chance.randint(1, max_words))
        return " ".join(
            "".join(self.chance.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def main(self, tag: str, max_words: int) -> str:
        """Generate an article block, occasionally with a link, and record its text as main content."""
        text = self.words(max_words)
        link = self.words(3) if self.chance.random() < 0.2 else ""
        self.main_blocks.append(f"{text} {link}".strip())
        return _render_element(tag, f'{text} <a href="/">{link}</a>')

    def article(self) -> str:
        inner = ""
        if self.chance.random() < 0.75:
            inner = self.main(self.chance.choice(("h1", "h1", "h1", "h2")), 10)
            inner = (
                _render_element("header", inner)
                if self.style == "semantic" and self.chance.random() < 0.3
                else inner
            )
        body = self.main("p", self.paragraph_words)
        for _ in range(self.chance.choice((0, 1, 2, 4, 8, 16))):
            body += self.parts(_INSIDE_ARTICLE, 0.025) + self.section()
        inner += (
            self.named("div", "article", body) if self.chance.random() < 0.3 else body
        )
        inner += (
            self.parts(("sharing", "footer", "comments"), 0.1)
            if self.style != "plain"
            else ""
        )
        if self.style == "semantic":
            return _render_element(
                self.chance.choice(("article", "article", "main")), inner
            )
        return self.named(
            self.chance.choice(("div", "div", "section", "", "")), "article", inner
        )

    def section(self) -> str:
        kind = self.chance.choices(
            ("p", "heading", "list", "table", "nested", "other"), (12, 2, 1, 1, 2, 2)
        )[0]
        if kind == "heading":
            return self.main(self.chance.choice(("h2", "h3", "h4", "h5", "h6")), 6)
        if kind == "list":
            tag, item_tags = self.chance.choice(
                (("ul", ["li"] * 3), ("ol", ["li"] * 2), ("dl", ["dt", "dd"]))
            )
            return _render_element(
                tag, "".join(self.main(item_tag, 12) for item_tag in item_tags)
            )
        if kind == "table":
            rows = "".join(
                _render_element("tr", self.main(cell_tag, 3) + self.main(cell_tag, 3))
                for cell_tag in ("th", "td")
            )
            return _render_element(
                "table",
                _render_element(self.chance.choice(("tbody", "thead", "")), rows),
            )
        if kind == "nested":
            tag, item_tag = self.chance.choice(
                (("blockquote", "p"), ("section", "p"), ("figure", "figcaption"))
            )
            return _render_element(
                tag,
                "".join(
                    self.main(item_tag, 40) for _ in range(self.chance.randint(1, 3))
                ),
            )
        if kind == "other":
            return (
                self.main(
                    self.chance.choice(("pre", "div", "blockquote", "")),
                    self.paragraph_words,
                )
                + "<hr>"
            )
        return self.main("p", self.paragraph_words)

    def wrapped(self, inner: str) -> str:
        """Wrap ``inner`` in a random layout element, whose class name may be misleading (e.g. ``with-sidebar``)."""
        return self.chance.choice(
            (
                _render_element("div", inner),
                f"<table><tr><td>{self.links()}</td><td>{inner}</td></tr></table>",
                self.named(
                    "div", self.chance.choice(("article", "article", "sidebar")), inner
                ),
                *(
                    (inner, inner, _render_element("main", inner))
                    if self.style == "semantic"
                    else ()
                ),
            )
        )

    def parts(self, cues: tuple[str, ...], probability: float) -> str:
        eligible_cues = [
            cue for cue in cues if self.style != "plain" or cue in _OBVIOUS_BOILERPLATE
        ]
        return "".join(
            self.part(cue)
            for cue in eligible_cues
            if self.chance.random() < probability
        )

    def part(self, cue: str) -> str:
        """Generate a boilerplate section. If its markup identifies it, its content may resemble article text."""
        if self.style == "plain":
            return _render_element(
                "div", self.links() + (self.words(6) if cue == "footer" else "")
            )
        if cue == "comments":
            entry_tag = self.chance.choice(("div", "article", "li", ""))
            entry_cue = self.chance.choice((cue, ""))
            inner = "".join(
                self.named(entry_tag, entry_cue, self.prose())
                for _ in range(self.chance.choice((1, 3, 12)))
            )
        elif cue == "form":
            inner = _render_element(
                self.chance.choice(("label", "p")), self.words(12)
            ) + _render_element("button", self.words(2))
        else:
            inner = self.chance.choice(
                (
                    self.links(),
                    self.prose(),
                    self.words(30),
                    self.prose() + self.links(),
                )
            )
        if self.chance.random() < 0.3:
            inner = (
                _render_element(
                    "h1" if cue == "header" else self.chance.choice(("h2", "h3")),
                    self.words(4),
                )
                + inner
            )
        if cue == "hidden":
            return self.chance.choice(
                (f"<div hidden>{inner}</div>", _render_element("dialog", inner))
            )
        if self.style == "semantic" and cue in _SEMANTIC_TAGS:
            return _render_element(_SEMANTIC_TAGS[cue], inner)
        return self.named(
            self.chance.choice(
                ("div", "div", "section") if "<" in inner else ("div", "p")
            ),
            cue,
            inner,
        )

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(4)}</a>' for _ in range(self.chance.randint(2, 5))
        ]
        return self.chance.choice(
            (
                " | ".join(links),
                _render_element(
                    "ul", "".join(_render_element("li", link) for link in links)
                ),
            )
        )

    def prose(self) -> str:
        return "".join(
            _render_element("p", self.words(60))
            for _ in range(self.chance.randint(1, 3))
        )

    def named(self, tag: str, cue: str, inner: str) -> str:
        if self.style == "plain" or not (tag and cue):
            return _render_element(tag, inner)
        class_prefix = (
            self.chance.choice(CUE_WORDS["article"])
            if self.chance.random() < 0.2
            else "site"
        )
        return f'<{tag} class="{class_prefix}-{self.chance.choice(CUE_WORDS[cue])}">{inner}</{tag}>'


def _render_element(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag}>" if tag else inner
