"""Synthetic labelled training pages with common web layouts and placeholder text.

They cover boilerplate that a user's own labelled pages may lack, and make the model usable without labelled data.
"""

import random
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYNTHETIC_PAGE_COUNT = 800

# The semantic tag and typical class names of each page section.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "site-header", "masthead", "topbar"]),
    "menu": ("nav", ["nav", "main-menu", "navbar", "breadcrumbs", "pagination"]),
    "notice": ("dialog", ["cookie-notice", "consent", "alert", "modal"]),
    "advert": ("aside", ["ad", "advert", "banner", "sponsored-content", "promo"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "side"]),
    "form": ("form", ["newsletter", "search-form", "login"]),
    "comments": ("section", ["comments", "comment-list", "discussion", "replies"]),
    "extras": ("footer", ["share", "post-tags", "entry-meta", "byline"]),
    "footer": ("footer", ["footer", "site-footer", "colophon", "legal"]),
}
_BOILERPLATE_LINES = {
    "notice": ["We use cookies.", "Read our privacy policy."],
    "advert": ["Advertisement", "Sponsored"],
    "sidebar": ["Related stories", "Read more"],
    "form": ["Subscribe to our newsletter", "Log in"],
    "comments": ["Comments", "Leave a reply"],
    "extras": ["Share this"],
    "footer": ["&copy; 2024", "All rights reserved.", "Terms of use"],
}


class _PageGenerator:
    """Generates one page whose sections are marked by semantic tags, class names, both or neither."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tags, self._classes = self._random.choice(
            [(1, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]
        )
        self._paragraph = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "x" * self._random.randint(2, 9)
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _prose(self) -> str:
        text = self._words(*self._random.choice([(1, 4), (4, 20), (15, 60), (40, 90)]))
        link = f' <a href="/">{self._words(1, 4)}</a>' if self._chance(0.2) else ""
        return text + link + "." * self._chance(0.85)

    def _several(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.6):
            return (
                "<ul>"
                + self._several(
                    lambda: f'<li><a href="/">{self._words(1, max_words)}</a>', 2, 6
                )
                + "</ul>"
            )
        return (
            "<div>"
            + self._several(
                lambda: f'<a href="/">{self._words(1, max_words)}</a> | ', 2, 6
            )
            + "</div>"
        )

    def _comment(self) -> str:
        tag = self._random.choice(["div", "li", "article" if self._tags else "div"])
        author = (
            f"<div>{self._words(1, 2)}{self._random.choice(['', ' says:', ' wrote:'])}</div>"
            * self._chance(0.7)
        )
        return f"<{tag}>{author}<p>{self._prose()}</p></{tag}>"

    def _filling(self, section: str) -> str:
        boilerplate = (
            f"<div>{self._random.choice(_BOILERPLATE_LINES[section])}</div>"
            if section in _BOILERPLATE_LINES
            else ""
        )
        blurb = self._random.choice([self._prose(), f"<p>{self._prose()}</p>"])
        if section == "header":
            tag = self._random.choice(["h1", "div", "p"])
            return f"<{tag}>{self._words(1, 5)}</{tag}>" + self._links() * self._chance(
                0.4
            )
        if section in ("menu", "extras"):
            return boilerplate * self._chance(0.3) + (
                self._links() if self._chance(0.85) else self._words(2, 8)
            )
        if section == "sidebar":
            teaser = (
                f"<article><h2>{self._words(2, 8)}</h2><p>{self._prose()}</p></article>"
                if self._tags
                else blurb
            )
            return f"<h3>{self._words(1, 3)}</h3>" + self._random.choice(
                [blurb, teaser, boilerplate + self._links(8)]
            )
        if section == "comments":
            make_comment = (
                self._comment
                if self._chance(0.8)
                else lambda: f"<p>{self._prose()}</p>"
            )
            return boilerplate * self._chance(0.5) + self._several(make_comment, 1, 6)
        if section == "form":
            return (
                boilerplate
                + blurb * self._chance(0.5)
                + f"<label>{self._words(1, 3)}</label><button>xx</button>"
            )
        return (
            boilerplate * self._chance(0.5) + blurb + self._links() * self._chance(0.3)
        )

    def _furniture(
        self, section: str, probability: float, unmarked_share: float = 0
    ) -> str:
        if not self._chance(probability):
            return ""
        tag, class_names = _PAGE_SECTIONS[section]
        tag = (
            tag
            if self._tags
            and self._chance(
                0.6 if self._classes or section in ("notice", "advert") else 1
            )
            else "div"
        )
        has_class = self._classes or self._tags and tag in ("div", "section")
        class_name = self._random.choice(class_names) if has_class else ""
        if self._chance(unmarked_share):
            tag, class_name = "div", "box"
        return f'<{tag} class="{class_name}" data-label="other">{self._filling(section)}</{tag}>'

    def _article_block(self) -> str:
        if (self._tags or self._classes) and self._chance(0.12):
            return self._furniture(
                self._random.choice(
                    ["advert", "sidebar", "form", "notice", "menu", "extras"]
                ),
                1,
            )
        if self._chance(0.75):
            return self._paragraph.format(self._prose())
        return self._random.choice(
            [
                f"<h2>{self._words(1, 8)}</h2>",
                f"<div>{self._prose()}</div>",
                f"<blockquote>{self._prose()}</blockquote>",
                f"<ul>{self._several(lambda: f'<li>{self._words(1, 12)}', 2, 4)}</ul>",
                f"<table><tr>{self._several(lambda: f'<td>{self._words(1, 4)}', 2, 5)}</table>",
                f'<p><a href="/">{self._words(1, 9)}</a></p>',
                f"<p>{self._random.choice(_BOILERPLATE_LINES['footer'] + _BOILERPLATE_LINES['notice'])}</p>",
            ]
        )

    def _article(self) -> str:
        has_markers = self._tags or self._classes
        title = (
            f"<h1>{self._words(1, 12)}{'.' * self._chance(0.3)}</h1>"
            * self._chance(0.9)
        )
        tag = (
            self._random.choice(["article", "article", "article", "main", "div"])
            if self._tags
            else "div"
        )
        if tag != "div" and self._chance(0.3):
            title = f"<header>{title}{self._furniture('extras', 0.6)}</header>"
        body = self._several(self._article_block, 1, self._random.choice([2, 6, 12]))
        if self._chance(0.3):
            body = (
                f"<div>{body}</div>"
                + f"<div>{self._several(self._article_block, 1, 4)}</div>"
                * self._chance(0.4)
            )
        footer = self._furniture("extras", 0.3 * has_markers) + self._furniture(
            "comments", 0.2 * has_markers
        )
        class_name = (
            self._random.choice(
                ["content", "post", "entry-content", "story", "main", ""]
            )
            if self._classes
            else ""
        )
        if tag == "div" and self._chance(0.2):
            # This article has no block-level wrapper; the inline element exists only to carry the label.
            tag, class_name = "font", ""
        return f'<{tag} class="{class_name}" data-label="main">{title}{body}{footer}</{tag}>'

    def page(self) -> str:
        has_article = self._chance(0.94) or not (self._tags or self._classes)
        # Even well-structured sites use generic class names for some of the sections around the article.
        make_section = partial(self._furniture, unmarked_share=0.2 * has_article)
        main_column = self._article() * has_article + make_section("comments", 0.4)
        if self._chance(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if self._tags
                else f"<div>{main_column}</div>"
            )
        columns = [
            main_column,
            make_section("sidebar", 0.6),
            make_section("advert", 0.3),
        ]
        self._random.shuffle(columns)
        body = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.12)
            else "".join(columns)
        )
        top_sections = [
            make_section("notice", 0.3),
            make_section("header", 0.6),
            make_section("menu", 0.8),
            make_section("advert", 0.4),
        ]
        bottom_sections = [
            make_section("form", 0.25),
            make_section("footer", 0.85),
            make_section("notice", 0.2),
        ]
        return (
            self._article()
            if self._chance(0.06)
            else "".join([*top_sections, body, *bottom_sections])
        )


def generate_synthetic_pages(
    spark: SparkSession, count: int = SYNTHETIC_PAGE_COUNT, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages in an ``html`` column, labelled for ``train_extractor``. Deterministic for a given seed."""
    pages = [
        _PageGenerator(seed).page() for seed in range(first_seed, first_seed + count)
    ]
    return spark.createDataFrame(pa.table({"html": pa.array(pages, pa.string())}))
