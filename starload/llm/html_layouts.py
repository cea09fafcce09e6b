"""Synthetic labelled pages in common layouts, for training a content model with little or no hand-labelled data.

The model uses structural rather than semantic features, so the pages are filled with random words. Page sections
are marked up with semantic tags, with class names, or with neither.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starload.llm.html_extraction import BLOCK_SEPARATOR

# Maps each page section to its semantic tag and its common class names.
_BOILERPLATE_SECTIONS = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar"),
    "notice": ("div", "cookie-banner consent notice modal alert"),
    "advert": ("div", "ad advert ad-slot sponsored promo banner"),
    "sidebar": ("aside", "sidebar widget related related-posts popular side-content"),
    "tools": ("footer", "share social tags post-meta article-footer"),
    "thread": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment reply comment-body"),
    "footer": ("footer", "footer site-footer legal"),
    "title": ("header", "entry-header post-header title headline"),
    "article": ("article", "post article story entry content"),
    "prose": ("div", "entry-content article-body post-text prose"),
    "main": ("main", "main content page-content primary"),
    "wrapper": ("div", "wrapper container page row layout has-sidebar"),
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el is or um".split()
_NOTICES = (
    "We use cookies.",
    "© All rights reserved.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "Sponsored",
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with ``html`` and ``main_text`` columns, deterministically for a given seed."""

    def generate_batches(batches):
        for batch in batches:
            pages = [
                _PageGenerator(f"{seed}/{page_id}").compose()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*pages))), names=["html", "main_text"]
            )

    return spark.range(count, numPartitions=count // 1000 + 1).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._naming = self._random.choice(("tags", "classes", "mixed", "none"))
        self._blocks: list[str] = []

    def compose(self) -> tuple[str, str]:
        if self._chance(0.03):
            return self._block("body", 3, 150), self._blocks[0]
        top = self._some(0.6, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert, self._form
        )
        content = self._some(0.2, self._menu) + self._some(0.93, self._article)
        content += self._some(
            0.35, self._tools, self._advert, self._thread, self._sidebar
        )
        content += self._some(0.15, self._teasers)
        if self._chance(0.5):
            content = self._part("main", content)
        content = (
            self._some(0.25, self._sidebar) + content + self._some(0.4, self._sidebar)
        )
        if self._chance(0.4):
            content = self._part("wrapper", content)
        body = (
            top
            + content
            + self._some(0.2, self._form, self._notice)
            + self._some(0.85, self._footer)
        )
        if self._chance(0.3):
            body = (
                f"<form>{body}</form>"
                if self._chance(0.15)
                else self._part("wrapper", body)
            )
        return f"<html><body>{body}</body></html>", BLOCK_SEPARATOR.join(self._blocks)

    def _article(self) -> str:
        title = (
            self._block("h1" if self._chance(0.7) else "h2", 2, 12)
            if self._chance(0.9)
            else ""
        )
        if title and self._chance(0.25):
            title = self._part("title", title + self._some(0.5, self._byline))
        elif self._naming != "none":
            title += self._some(0.15, self._byline)
        if self._chance(0.15):
            intro = self._prose(1) if self._chance(0.5) else ""
            body = intro + self._sections(self._random.choice(("section", "div")), 2)
        elif self._chance(0.1):
            depth = self._random.randint(1, 3)
            body = "".join(
                f"{'<div>' * depth}{self._block('p', 2, 90)}{'</div>' * depth}"
                for _ in self._times(2, 8)
            )
        else:
            body = self._prose(self._random.choice((2, 8, 16)))
        if self._chance(0.3):
            body = self._part("prose", body)
            if self._naming != "none" and self._chance(0.3):
                body += self._advert() + self._part("prose", self._prose(3))
        if self._chance(0.1):
            return title + (body if self._chance(0.4) else self._part("article", body))
        return self._part(
            "article",
            title + body + self._some(0.15, self._tools, self._sidebar, self._thread),
        )

    def _sections(self, tag: str, level: int) -> str:
        def build_section() -> str:
            body = self._block(f"h{level}", 1, 6) + self._prose(3)
            return f"<{tag}>{body}{self._sections(tag, 3) if level == 2 and self._chance(0.2) else ''}</{tag}>"

        return "".join(build_section() for _ in self._times(2, 3))

    def _prose(self, max_extra_blocks: int) -> str:
        paragraph_tag = "div" if self._chance(0.06) else "p"
        weights = {
            lambda: self._block(paragraph_tag, 15, 150): 60,
            lambda: self._block(paragraph_tag, 1, 12): 14,
            lambda: self._block(self._random.choice(("h2", "h3", "h4")), 1, 8): 6,
            lambda: self._block(self._random.choice(("blockquote", "pre")), 4, 50): 3,
            lambda: f"<blockquote>{self._block('p', 4, 50)}</blockquote>": 2,
            lambda: self._several(
                self._random.choice(("ul", "ol")), lambda: self._block("li", 1, 20)
            ): 5,
            lambda: self._several(
                "dl", lambda: self._block("dt", 1, 3) + self._block("dd", 3, 20)
            ): 1,
            lambda: f"<table>{self._row('th')}{self._row('td')}{self._row('td')}</table>": 2,
            lambda: f"<figure><img>{self._block('figcaption', 3, 15)}</figure>": 1,
            self._advert: 4,
            self._form: 1,
        }
        builders = self._random.choices(
            list(weights),
            list(weights.values()),
            k=self._random.randint(0, max_extra_blocks),
        )
        return self._block(paragraph_tag, 1, 120) + "".join(
            build() for build in builders
        )

    def _row(self, cell_tag: str) -> str:
        return self._several("tr", lambda: self._block(cell_tag, 1, 4))

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        if self._chance(0.02):
            words.append(self._random.choice(_NOTICES))
        self._blocks.append(" ".join(words))
        if len(words) > 5 and self._chance(0.2):
            link_end = self._random.randint(2, min(len(words) - 1, 25))
            words[1], words[link_end] = (
                f'<a href="/">{words[1]}',
                f"{words[link_end]}</a>",
            )
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        tag = self._random.choice(("h1", "div", "p"))
        name = self._link(3) if self._chance(0.4) else self._words(1, 3)
        return self._part(
            "header",
            f"<{tag}>{name}</{tag}>"
            + self._some(0.4, self._line, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        text = f"{_NOTICES[0] * self._chance(0.6)} {self._words(4, 40)} {self._link(2) * self._chance(0.5)}"
        return self._part("notice", f"<p>{text}</p>" if self._chance(0.5) else text)

    def _advert(self) -> str:
        text = self._link(12) if self._chance(0.4) else self._words(3, 25)
        if self._naming == "none" or self._chance(0.2):
            text = f"{self._random.choice(_NOTICES[3:])} {text}"
        if self._naming != "none" and self._chance(0.2):
            tag = self._random.choice(("p", "ins", "span"))
            return f'<{tag} class="{self._random.choice(_BOILERPLATE_SECTIONS["advert"][1].split())}">{text}</{tag}>'
        return self._part("advert", f"<p>{text}</p>" if self._chance(0.3) else text)

    def _sidebar(self) -> str:
        headings = [self._heading(self._words(1, 3)) for _ in self._times(1, 2)]
        widgets = [
            heading + self._some(0.4, self._line) + self._links(8)
            for heading in headings
        ]
        return self._part(
            "sidebar",
            "".join(
                f"<div>{widget}</div>" if self._chance(0.5) else widget
                for widget in widgets
            ),
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "article", f"{self._heading(self._link(8))}<p>{self._words(5, 25)}</p>"
            )

        return (
            self._several("div" if self._naming == "none" else "section", build_teaser)
            if self._blocks
            else ""
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.5, self._line)}<label>{self._words(1, 4)}</label><input></form>"

    def _tools(self) -> str:
        return self._part("tools", self._links(2))

    def _byline(self) -> str:
        return f'<p class="{self._random.choice(("byline", "meta", "author"))}">{self._words(2, 8)}</p>'

    def _thread(self) -> str:
        def build_comment() -> str:
            author = self._link(2) if self._chance(0.5) else self._words(1, 4)
            return self._part(
                "comment",
                f"<div>{author}</div>" * self._chance(0.8)
                + f"<p>{self._words(3, 90)}</p>",
            )

        if self._naming != "none" and self._chance(0.2):
            entries = "".join(
                f"<li>{self._words(3, 90)}</li>" for _ in self._times(1, 6)
            )
            return f'<ol class="comments">{entries}</ol>'
        heading = self._heading("Comments" if self._chance(0.6) else self._words(1, 2))
        return self._part(
            "thread",
            heading * self._chance(0.7)
            + "".join(build_comment() for _ in self._times(1, 6)),
        )

    def _footer(self) -> str:
        text = f"{_NOTICES[1] * self._chance(0.7)} {self._words(2, 30)}"
        links = self._links(2) * self._chance(0.5)
        return self._part(
            "footer", links + (f"<p>{text}</p>" if self._chance(0.6) else text)
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = _BOILERPLATE_SECTIONS[section]
        if self._naming == "none":
            return f'<div class="x{self._random.randrange(100)}">{inner_html}</div>'
        use_semantic_tag = (
            self._naming == "tags" or self._naming == "mixed" and self._chance(0.5)
        )
        use_class = (
            not use_semantic_tag or tag in ("div", "section") or self._chance(0.3)
        )
        tag = tag if use_semantic_tag else "div"
        return f'<{tag} class="{self._random.choice(classes.split()) * use_class}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return self._several("ul", lambda: f"<li>{self._link(max_words)}</li>")
        return " | ".join(self._link(max_words) for _ in self._times(2, 6))

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _heading(self, text: str) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{text}</h{level}>"

    def _line(self) -> str:
        return f"<p>{self._words(3, 45)}</p>"

    def _words(self, min_words: int, max_words: int) -> str:
        syllable_counts = (
            self._random.randint(1, 4) for _ in self._times(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(_SYLLABLES, k=count))
            for count in syllable_counts
        )

    def _several(self, tag: str, build_item: Callable[[], str]) -> str:
        return f"<{tag}>{''.join(build_item() for _ in self._times(2, 5))}</{tag}>"

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
