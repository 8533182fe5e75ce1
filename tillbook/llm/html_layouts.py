"""Generate synthetic labelled pages by rendering crawled text in random layouts with known main content.

Main content and boilerplate are sampled from the same text, which forces a model to learn page structure. Each page
identifies its components with HTML5 elements, with classes and ids, or not at all.
"""

from __future__ import annotations

from html import escape
from random import Random

# Maps each page component to its HTML5 elements and commonly used class names.
PAGE_COMPONENTS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav navbar menu main-menu breadcrumbs"),
    "notice": ("", "notice cookie-banner consent popup alert"),
    "advert": ("", "ad advert sponsored promo ad-content"),
    "sidebar": ("aside", "sidebar related-posts widget"),
    "form": ("form", "newsletter subscribe search-form"),
    "sharing": ("", "share social tags"),
    "comments": ("", "comments comment-list discussion replies"),
    "footer": ("footer", "footer site-footer legal"),
    "article header": ("header", "entry-header"),
    "article": (
        "article article article main",
        "article post content entry-content story main",
    ),
    "column": ("main", "main content"),
}
PAGE_WRAPPERS = (
    "<div>{}</div>",
    '<div class="has-sidebar">{}</div>',
    "<form>{}</form>",
)


class PageGenerator:
    """Generates one random page from ``words``. Calling ``html`` populates ``main_text`` with the article's blocks."""

    def __init__(self, words: list[str], seed: int):
        self.words = words
        self.random = Random(seed)
        self.main_text = []
        self.naming = self.random.choice(
            ["elements", "elements", "classes", "classes", "none"]
        )
        self.container = self.random.choice(["div"] * 5 + ["section", "td"])
        self.paragraph = "div" if self.chance(0.15) else "p"
        self.interruptions = (
            0 if self.naming == "none" else self.random.choice([0, 0.1, 0.4])
        )

    def html(self) -> str:
        page_top = self.some(self.header, self.menu, self.notice, self.advert)
        content = self.article() + self.some(self.sharing, self.comments)
        content = self.part("column", content) if self.chance(0.3) else content
        sidebar = self.some(self.sidebar)
        content = sidebar + content if self.chance(0.4) else content + sidebar
        body = (
            page_top
            + content
            + self.some(self.form, self.advert, self.notice)
            + self.footer() * self.chance(0.9)
        )
        body = (
            self.random.choice(PAGE_WRAPPERS).format(body) if self.chance(0.3) else body
        )
        return f"<html><body>{body}</body></html>" if self.chance(0.9) else body

    def article(self) -> str:
        headline = (
            self.main_block("h2" if self.chance(0.15) else "h1", 2, 12)
            if self.chance(0.85)
            else ""
        )
        if headline and self.naming != "none" and self.chance(0.3):
            headline = self.part(
                "article header", headline + f'<p class="byline">{self.prose(2, 6)}</p>'
            )
        body = self.main_block(self.paragraph, 1, 90) + "".join(
            self.passage() for _ in range(self.length(1, 16) - 1)
        )
        body = self.random.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        ).format(body)
        if self.naming != "none" and self.chance(0.3):
            body += self.some(self.sharing, self.footer, self.comments)
        return self.part("article", headline + body)

    def passage(self) -> str:
        if self.chance(self.interruptions):
            return self.random.choice(
                [
                    self.advert,
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                    self.sharing,
                ]
            )()
        if self.chance(0.75):
            return self.main_block(self.paragraph, 1, 6 if self.chance(0.15) else 120)
        outer_tag, inner_tag, max_words = self.random.choice(
            [
                ("", "h2", 8),
                ("", "h3", 8),
                ("", "pre", 40),
                ("", "div", 80),
                ("ul", "li", 20),
                ("ol", "li", 20),
            ]
            + [
                ("blockquote", "p", 50),
                ("table", "td", 6),
                ("figure", "figcaption", 12),
                ("dl", "dd", 20),
            ]
        )
        blocks = "".join(
            self.main_block(inner_tag, 1, max_words)
            for _ in range(self.length(1, 5) if outer_tag else 1)
        )
        return (
            f"<{outer_tag}>{'<tr>' * (inner_tag == 'td')}{blocks}</{outer_tag}>"
            if outer_tag
            else blocks
        )

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.run(min_words, max_words)
        self.main_text.append(" ".join(words))
        fragments = list(map(escape, words))
        if tag != "h1" and self.chance(0.25):
            start = self.random.randrange(len(fragments))
            fragments[start : start + 3] = [
                f'<a href="#">{" ".join(fragments[start : start + 3])}</a>'
            ]
        return f"<{tag}>{' '.join(fragments)}</{tag}>"

    def header(self) -> str:
        site_name = self.link(1, 3) if self.chance(0.6) else self.prose(1, 3)
        logo = self.random.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(site_name)
        return self.part(
            "header", logo + self.some(self.menu, lambda: self.line(2, 10))
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        return self.part(
            "notice",
            self.line(6, 40, " cookies" * self.chance(0.5)) + self.some(self.button),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(3, 15) if self.chance(0.4) else self.line(2, 30)
        )

    def sidebar(self) -> str:
        content = self.some(lambda: self.links(9), lambda: self.line(8, 70))
        return self.part("sidebar", self.some(self.heading) + content)

    def form(self) -> str:
        return self.part("form", self.line(2, 25) + "<input>" + self.button())

    def sharing(self) -> str:
        return self.part("sharing", self.links(2))

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article"]
            if self.naming == "elements"
            else ["div", "li"]
        )
        class_attr = (
            ""
            if self.naming == "none"
            else self.random.choice(["", ' class="comment"', ' class="text"'])
        )
        items = (
            f"<{tag}{class_attr}>{self.line(1, 4)}{self.line(3, 90)}</{tag}>"
            for _ in range(self.length(1, 6))
        )
        return self.part("comments", self.some(self.heading) + "".join(items))

    def footer(self) -> str:
        return self.part(
            "footer",
            self.some(lambda: self.links(2))
            + self.line(3, 40, " ©" * self.chance(0.6)),
        )

    def part(self, component: str, inner_html: str) -> str:
        elements, classes = (names.split() for names in PAGE_COMPONENTS[component])
        tag = self.container if self.chance(0.8) else "div"
        class_attr = ""
        if self.naming == "elements" and elements:
            tag = self.random.choice(elements)
        elif self.naming != "none" and (
            component.startswith("article") or self.chance(0.95)
        ):
            class_attr = f' class="{self.random.choice(classes)}"'
        element = f"<{tag}{class_attr}>{inner_html}</{tag}>"
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def links(self, max_words: int) -> str:
        links = [self.link(1, max_words) for _ in range(self.length(2, 8))]
        return (
            " | ".join(links)
            if self.chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="#">{self.prose(min_words, max_words)}</a>'

    def line(self, min_words: int, max_words: int, suffix: str = "") -> str:
        template = self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} "]
        )
        return template.format(self.prose(min_words, max_words) + suffix)

    def heading(self) -> str:
        return self.random.choice(["<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self.prose(1, 4)
        )

    def button(self) -> str:
        return f"<button>{self.prose(1, 2)}</button>"

    def some(self, *builders) -> str:
        return "".join(
            build()
            for build in self.random.sample(
                builders, self.random.randint(0, len(builders))
            )
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self.run(min_words, max_words)))

    def run(self, min_words: int, max_words: int) -> list[str]:
        start = self.random.randrange(len(self.words))
        return [
            self.words[(start + offset) % len(self.words)]
            for offset in range(self.length(min_words, max_words))
        ]

    def length(self, min_length: int, max_length: int) -> int:
        return round(
            min_length * (max_length / min_length) ** self.random.betavariate(1.6, 1)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
