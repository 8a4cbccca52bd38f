"""Generate the text extractor's default training set: common page layouts filled with synthetic text."""

import random
from collections.abc import Callable

# Common markup variants for each page section.
_WRAPPERS = {
    "header": [
        "header",
        'div class="site-header"',
        'div id="masthead"',
        'div role="banner"',
    ],
    "menu": [
        "nav",
        'div class="main-menu"',
        'div role="navigation"',
        'div class="breadcrumbs"',
        "div",
    ],
    "notice": [
        'div class="cookie-notice"',
        'div id="consent"',
        'div role="dialog"',
        'div style="display:none"',
    ],
    "advert": [
        'div class="ad"',
        'aside class="sponsored"',
        'div class="promo-box"',
        'section id="ads"',
    ],
    "aside": [
        "aside",
        'div class="sidebar"',
        'div class="related-posts"',
        'section class="widget"',
    ],
    "form": ["form", 'form class="search"', 'div class="newsletter"'],
    "comments": [
        'section id="comments"',
        'div class="comment-list"',
        'div class="replies"',
    ],
    "footer": ["footer", 'div class="footer"', 'div role="contentinfo"'],
    "article": [
        "article",
        "article",
        "main",
        'div role="main"',
        'div class="post"',
        'div id="content"',
        "div",
        "td",
    ],
    "page": [
        "div",
        "div",
        "section",
        "main",
        'div class="content"',
        'div class="with-sidebar"',
    ],
}
_SECTION_TITLES = {
    "comments": ["Comments", "3 replies"],
    "aside": ["Related posts", "More stories"],
}
_BOILERPLATE_PHRASES = [
    "We use cookies ",
    "Subscribe ",
    "Advertisement ",
    "Sign up ",
    "Share ",
]


def _wrap_in_tag(start_tag: str, *children: str) -> str:
    return f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>"


class _PageGenerator:
    """Generates one random page and records which of its blocks belong to the article."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._anonymous = self._random.random() < 0.25
        self._partly_anonymous = self._random.random() < 0.3
        self._in_article = False
        self.main_text = []

    def _opening(self, section: str) -> str:
        """Choose a start tag for a page section. Some pages use little or no semantic markup."""
        use_generic_tag = (
            self._partly_anonymous
            and not self._in_article
            and self._random.random() < 0.5
        )
        if (self._anonymous or use_generic_tag) and section != "form":
            return self._pick(["div", f'div class="c{self._random.randrange(99)}"'])
        return self._pick(_WRAPPERS[section])

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 9), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices("aeioulnrst", k=length)) for length in lengths
        )

    def _sentences(self, boilerplate_probability: float = 0.03) -> str:
        prefix = (
            self._pick(_BOILERPLATE_PHRASES)
            if self._random.random() < boilerplate_probability
            else ""
        )
        return (
            prefix
            + self._words(*self._pick([(2, 8), (8, 30), (30, 90)]))
            + self._pick([*"....?", ""])
        )

    def _link(self) -> str:
        return _wrap_in_tag('a href="/"', self._words(1, 5))

    def _some(
        self, build_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            build_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, *sections: str) -> str:
        return "".join(
            self._boilerplate(section)
            for section in sections
            if self._random.random() < probability
        )

    def _links(self) -> str:
        if self._random.random() < 0.3:
            return self._some(lambda: self._link() + " | ", 3, 6)
        return _wrap_in_tag(
            "ul", self._some(lambda: _wrap_in_tag("li", self._link()), 2, 6)
        )

    def _comment(self) -> str:
        start_tag = self._pick(
            ["li", "div"]
            if self._anonymous
            else ['div class="comment"', "article", "li", "div"]
        )
        text = _wrap_in_tag(self._pick(["p", 'div class="text"']), self._sentences())
        return _wrap_in_tag(
            start_tag,
            self._some(
                lambda: _wrap_in_tag(self._pick(["h4", "div", "p"]), self._words(1, 3)),
                0,
                1,
            ),
            text,
        )

    def _boilerplate(self, section: str) -> str:
        title = self._pick([self._words(1, 4), *_SECTION_TITLES.get(section, [])])
        heading = self._some(
            lambda: _wrap_in_tag(self._pick(["h2", "h3"]), title), 0, 1
        )
        prose = self._pick(
            [
                self._sentences(0.4),
                self._some(lambda: _wrap_in_tag("p", self._sentences(0.4)), 1, 3),
            ]
        )
        builders = {
            "header": lambda: _wrap_in_tag(self._pick(["h1", "div"]), self._words(1, 4))
            + self._some(lambda: prose, 0, 1),
            "menu": self._links,
            "aside": lambda: heading
            + self._pick([prose, self._links(), prose + self._links()]),
            "form": lambda: prose
            + _wrap_in_tag("label", self._words(1, 3))
            + "<input>"
            + _wrap_in_tag("button", self._words(1, 2)),
            "comments": lambda: heading + self._some(self._comment, 1, 5),
            "footer": lambda: self._pick(["&copy; ", ""])
            + prose
            + self._some(self._links, 0, 1),
        }
        return _wrap_in_tag(
            self._opening(section),
            builders[section]() if section in builders else prose,
        )

    def _kept(self, tags: str, text: str) -> str:
        self.main_text.append(text)
        first, _, rest = text.partition(" ")
        markup = (
            f'<a href="/">{first}</a> {rest}'
            if len(rest) > len(first) and self._random.random() < 0.2
            else text
        )
        for tag in reversed(tags.split()):
            markup = _wrap_in_tag(tag, markup)
        return markup

    def _passage(self, paragraph_tags: str) -> str:
        def build_table_row() -> str:
            return _wrap_in_tag(
                "tr",
                self._some(
                    lambda: self._kept(self._pick(["td", "th"]), self._words(1, 4)),
                    2,
                    3,
                ),
            )

        builders = [
            lambda: self._kept(paragraph_tags, self._sentences()),
            lambda: self._kept(self._pick(["h2", "h3", "h4"]), self._words(1, 7)),
            lambda: self._kept(
                self._pick(["pre", "blockquote", "figcaption"]), self._sentences()
            ),
            lambda: _wrap_in_tag(
                self._pick(["blockquote", "div"]), self._kept("p", self._sentences())
            ),
            lambda: _wrap_in_tag(
                "section",
                self._kept("h2", self._words(1, 7)),
                self._kept("p", self._sentences()),
            ),
            lambda: _wrap_in_tag(
                self._pick(["ul", "ol"]),
                self._some(lambda: self._kept("li", self._words(1, 12)), 2, 4),
            ),
            lambda: _wrap_in_tag("table", self._some(build_table_row, 1, 2)),
            lambda: self._boilerplate(
                self._pick(["advert", "aside", "form", "notice", "menu"])
            ),
        ]
        return self._random.choices(
            builders, [14, 2, 1, 1, 1, 1, 0.6, 0 if self._anonymous else 2.5]
        )[0]()

    def _article(self) -> str:
        self._in_article = True
        start_tag = self._opening("article")
        title = self._kept(self._pick(["h1", "h1", "h1", "h2"]), self._words(1, 12))
        title += self._pick(
            [_wrap_in_tag('p class="byline"', self._words(2, 5)), "", "", ""]
        )
        if start_tag in ("article", "main") and self._random.random() < 0.3:
            title = _wrap_in_tag("header", title)
        elif not self._anonymous and self._random.random() < 0.2:
            title = _wrap_in_tag(
                self._pick(['div class="post-header"', 'header class="entry-header"']),
                title,
            )
        paragraph_tags = self._pick(["p", "p", "p", "p", "div", "div p"])
        body = self._kept(paragraph_tags, self._words(20, 80) + ".") + self._some(
            lambda: self._passage(paragraph_tags), 1, 10
        )
        if self._random.random() < 0.3:
            body = _wrap_in_tag(
                self._pick(['div class="entry-content"', "div", "section"]), body
            )
        article = (
            title
            + body
            + self._maybe(0 if self._anonymous else 0.15, "footer", "comments")
        )
        self._in_article = False
        # The article's wrapper element can be omitted when every other section has semantic markup.
        omit_wrapper = (
            not self._anonymous
            and not self._partly_anonymous
            and self._random.random() < 0.15
        )
        return article if omit_wrapper else _wrap_in_tag(start_tag, article)

    def html(self) -> str:
        top = self._maybe(0.6, "header", "menu") + self._maybe(0.3, "notice", "advert")
        middle = (
            self._maybe(0.2, "aside", "advert")
            + self._article()
            + self._maybe(0.4, "comments", "aside", "form")
        )
        if self._random.random() < 0.5:
            middle = _wrap_in_tag(self._opening("page"), middle)
        generic_footer = _wrap_in_tag(
            "div", _wrap_in_tag("p", self._pick(["&copy; ", ""]), self._words(2, 14))
        )
        bottom = (
            self._pick([generic_footer, "", ""])
            + self._maybe(0.7, "footer")
            + self._maybe(0.2, "notice")
        )
        return _wrap_in_tag("html", _wrap_in_tag("body", top, middle, bottom))


def generate_training_pages(n_pages: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate labelled pages as (HTML, main text) pairs."""
    pages = [_PageGenerator(seed * n_pages + i) for i in range(n_pages)]
    return [(page.html(), "\n".join(page.main_text)) for page in pages]
