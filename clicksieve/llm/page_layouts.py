"""Synthetic labelled pages for bootstrapping a model on an unlabelled crawl.

Random filler text is rendered in common web layouts, using semantic elements, descriptive class names, or neither.
Page features do not depend on the wording, so filler works as well as real prose for training.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The typical (tag, class name) for each page section.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "related": ("nav", "related"),
    "comments": ("section", "comments"),
    "byline": ("footer", "byline"),
    "footer": ("footer", "footer"),
    "main": ("main", "content"),
    "story": ("article", "post"),
    "story head": ("header", "post-header"),
}

# Layout templates with placeholders for the top, the two columns and the bottom of a page.
_PAGE_TEMPLATES = (
    "{}{}{}{}",
    "{}<div>{}{}</div>{}",
    "{}<table><tr><td>{}<td>{}</table>{}",
    "<div><div>{}</div>{}{}<div>{}</div></div>",
    "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>",
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` distinct pages with their ``html`` and main ``text``. Deterministic for a given seed."""
    pages = [_PageGenerator(Random(f"{seed}/{i}")).page() for i in range(num_pages)]
    return spark.createDataFrame(pa.table(list(zip(*pages)), names=["html", "text"]))


class _PageGenerator:
    """Generates one random page and records the lines of its main text as the label."""

    def __init__(self, rng: Random):
        self._random, self._lines = rng, []
        self._styles = rng.choice(
            [["semantic"], ["named"], ["plain"], ["semantic", "named", "plain"]]
        )

    def page(self) -> tuple[str, str]:
        if self._chance(0.08):
            return self._fragment()
        site_name = self._words(1, 3)
        headline = self._words(2, 10)
        name_template = self._random.choice(
            ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<p>{}</p>"]
        )
        header = self._part(
            "header",
            name_template.format(site_name)
            + self._sometimes(0.4, f"<p>{self._words(3, 14)}</p>"),
        )
        top = self._some_of(
            header, self._links("menu"), self._blurb("notice"), self._blurb("advert")
        )
        main_column = (
            self._article(headline)
            if "plain" in self._styles or self._chance(0.9)
            else ""
        )
        main_column += self._some_of(
            self._comments(),
            self._links("related"),
            self._form(),
            self._blurb("advert"),
        )
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        sidebar = (
            self._words(3, 30)
            if self._chance(0.2)
            else self._teaser() + self._links("")
        )
        columns = [main_column, self._sometimes(0.7, self._part("sidebar", sidebar))]
        self._random.shuffle(columns)
        footer = self._part(
            "footer", self._sometimes(0.5, self._links("")) + self._blurb("")
        )
        bottom = self._some_of(footer, self._blurb("notice"))
        page_template = self._random.choice(_PAGE_TEMPLATES)
        if page_template.startswith("<") and self._chance(0.5):
            top, bottom = site_name, self._words(2, 12)
        title = self._random.choice(
            [
                headline,
                f"{headline} | {site_name}",
                f"{site_name}: {headline}",
                site_name,
            ]
        )
        body = page_template.format(top, *columns, bottom)
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self._lines),
        )

    def _fragment(self) -> tuple[str, str]:
        """Generate a minimal page with one line of text and an optional menu."""
        block_template = self._random.choice(
            ["{}", "<p>{}</p>", "<div>{}</div>", "<h1>{}</h1>", "<ul><li>{}</ul>"]
        )
        line = self._words(1, self._random.choice([3, 40]))
        page_template = self._random.choice(
            ["{}", "{}", "<body>{}</body>", "<article>{}</article>", "<main>{}</main>"]
        )
        return (
            self._sometimes(0.3, self._links("menu"))
            + page_template.format(block_template.format(line)),
            line,
        )

    def _article(self, headline: str) -> str:
        header = ""
        if self._chance(0.85):
            self._lines.append(headline)
            header = self._random.choice(["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>"]).format(
                headline
            )
            if self._chance(0.3):
                header = self._part(
                    "story head",
                    header + self._sometimes(0.5, f"<div>{self._words(2, 5)}</div>"),
                )
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>"]
        )
        sections = [
            self._section(paragraph_template, i > 0)
            for i in range(self._random.choice([1, 1, 1, 2, 4]))
        ]
        section_template = self._random.choice(
            ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(map(section_template.format, sections))
        if self._chance(0.15):
            header = self._random.choice([header, self._part("", header)])
            return header + self._random.choice([body, self._part("story", body)])
        return self._part(
            "story", header + body + self._sometimes(0.15, self._comments())
        )

    def _section(self, paragraph_template: str, has_heading: bool) -> str:
        blocks = [f"<h2>{self._line(1, 8)}</h2>"] if has_heading else []
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 9])):
            blocks.append(
                paragraph_template.format(
                    self._line(1, self._random.choice([4, 30, 80, 150]))
                )
            )
            if self._chance(0.25):
                blocks.append(self._inset())
        return "".join(blocks)

    def _inset(self) -> str:
        """Generate a block to insert between paragraphs, either article content or boilerplate."""
        num_items = self._random.randint(2, 4)
        match self._random.choice(
            ["ul", "ol", "dl", "table", "block", "block", "advert", "links"]
        ):
            case "ul" | "ol" as tag:
                return f"<{tag}>{''.join(f'<li>{self._line(1, 15)}</li>' for _ in range(num_items))}</{tag}>"
            case "dl":
                return (
                    f"<dl><dt>{self._line(1, 3)}</dt><dd>{self._line(2, 20)}</dd></dl>"
                )
            case "table":
                cell_tags = ["th", *["td"] * (num_items - 1)]
                rows = (
                    f"<tr><{cell_tag}>{self._line(1, 3)}<{cell_tag}>{self._line(1, 8)}</tr>"
                    for cell_tag in cell_tags
                )
                return f"<table>{''.join(rows)}</table>"
            case "block":
                quote_templates = [
                    "<blockquote>{}</blockquote>",
                    "<blockquote><p>{}</p></blockquote>",
                    "<pre>{}</pre>",
                ]
                other_templates = [
                    "<h3>{}</h3>",
                    "<h4>{}</h4>",
                    "<figure><figcaption>{}</figcaption></figure>",
                    "{}<hr>",
                ]
                return self._random.choice(quote_templates + other_templates).format(
                    self._line(2, 25)
                )
            case "advert":
                style = self._random.choice(["semantic", "named"])
                return self._blurb(self._random.choice(["advert", "byline"]), style)
        return self._links("related")

    def _line(self, min_words: int, max_words: int) -> str:
        """Generate and record a line of main text, sometimes with its first few words as a link."""
        self._lines.append(self._words(min_words, max_words))
        words = self._lines[-1].split()
        num_link_words = (
            self._random.randint(1, 5) if self._chance(0.2) and max_words > 3 else 0
        )
        return f'<a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}'

    def _comments(self) -> str:
        item_template = self._random.choice(
            [
                "<div><div>{}</div><p>{}</p></div>",
                "<div><b>{}</b><p>{}</p></div>",
                "<div><h4>{}</h4><div>{}</div></div>",
                "<li><span>{}</span><p>{}</p></li>",
                "<div><p>{}</p><p>{}</p></div>",
                "<p><b>{}</b> {}</p>",
            ]
        )
        items = "".join(
            item_template.format(self._words(1, 4), self._words(3, 90))
            for _ in range(self._random.randint(1, 6))
        )
        style = self._random.choice(self._styles)
        heading_template = self._random.choice(["<h2>{}</h2>", "<h3>{}</h3>"])
        if style == "semantic":
            return f"<section>{heading_template.format('Comments')}{items}</section>"
        return self._part(
            "comments",
            self._sometimes(0.6, heading_template.format(self._words(1, 3))) + items,
            style,
        )

    def _links(self, section: str) -> str:
        list_template, item_template = self._random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        max_words = self._random.choice([2, 9])
        links = (
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        )
        return self._part(
            section, list_template.format("".join(map(item_template.format, links)))
        )

    def _teaser(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 4)}</{tag}>" + self._sometimes(
            0.6, f"<p>{self._words(5, 70)}</p>"
        )

    def _form(self) -> str:
        return self._part(
            "form",
            f"<p>{self._words(3, 25)}</p><label>{self._words(1, 3)}</label><input>",
            "semantic",
        )

    def _blurb(self, section: str, style: str | None = None) -> str:
        return self._part(
            section,
            self._random.choice(["{}", "<p>{}</p>"]).format(self._words(3, 45)),
            style,
        )

    def _part(self, section: str, inner_html: str, style: str | None = None) -> str:
        style = style or self._random.choice(self._styles)
        if not section or style == "plain":
            return f'<div class="c{self._random.randrange(1000)}">{inner_html}</div>'
        tag, class_name = _SECTION_MARKUP[section]
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if style == "semantic"
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(3, 9), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _some_of(self, *sections: str) -> str:
        return "".join(
            self._sometimes(0.6, section)
            for section in self._random.sample(sections, len(sections))
        )

    def _sometimes(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
