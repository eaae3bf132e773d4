"""Generate synthetic labelled web pages to train an extractor without hand-labelled data.

Each page surrounds an article with boilerplate in a random layout. Regions are marked by semantic
tags, descriptive class names or neither, so a model must also learn from density and position.
Only the structure of the placeholder text matters. Article words are labelled by containing
:data:`ARTICLE_MARK`.
"""

import random

from tallyhouse.llm.dom import HINT_WORDS, TAG_HINTS, Hint

ARTICLE_MARK, _CLUTTER_MARK = "a", "z"

_TAG_BY_HINT = {hint: tag for tag, hint in reversed(TAG_HINTS.items())}
_WRAPPER_NAMES = ["", "container", "row", "wrapper", "page", "col", "inner"] * 2 + [
    "site-content",
    "main",
    "page-body",
]
_PAGE_STATES = ["layout has-sidebar", "with-nav", "page no-ads", "content-sidebar-wrap"]


def compose_page(seed: int) -> str:
    """Generate an HTML page deterministically from ``seed``."""
    return _PageGenerator(random.Random(seed)).page()


def _render_element(tag: str, inner: str, class_name: str = "") -> str:
    attributes = f' class="{class_name}"' if class_name else ""
    return f"<{tag}{attributes}>{inner}</{tag}>"


class _PageGenerator:
    def __init__(self, source: random.Random):
        self._random = source
        self._style = source.choices(["semantic", "named", "bare"], [4, 4, 2])[0]
        self._unmarked_clutter = 0
        self._paragraph_tag = source.choices(["p", "div", ""], [8, 1, 1])[0]
        # When markup identifies regions, length must not be a signal: an article may be one word.
        self._typical_words = (
            50 if self._style == "bare" else source.choice([2, 8, 25, 60, 120])
        )

    def page(self) -> str:
        article = self._article()
        # Even when the article is marked up, boilerplate often has uninformative class names.
        self._unmarked_clutter = self._random.choice([0, 0, 0.4])
        comments = self._maybe(0.4, self._comments)
        main = self._maybe(0.2, self._menu) + self._maybe(0.2, self._advert) + article
        main += (
            self._maybe(0.25, self._sidebar) + comments + self._maybe(0.2, self._form)
        )
        if self._style != "bare" and self._chance(0.4):
            main = self._region(Hint.MAIN, main)
        columns = [self._maybe(0.2, self._sidebar), self._wrap(main)]
        columns.append(self._maybe(0.5, self._sidebar))
        if self._style != "semantic" and self._chance(0.15):
            cells = "".join(_render_element("td", column) for column in columns)
            columns = [_render_element("table", _render_element("tr", cells))]

        top = [
            (0.6, self._header),
            (0.7, self._menu),
            (0.3, self._notice),
            (0.4, self._advert),
        ]
        bottom = [(0.2, self._advert), (0.85, self._footer), (0.2, self._notice)]
        self._random.shuffle(top)
        top_html, bottom_html = (
            "".join(self._maybe(*part) for part in parts) for parts in (top, bottom)
        )
        body = self._wrap(top_html + self._wrap("".join(columns)) + bottom_html)
        if "<h1" in article and self._chance(0.1):
            tag = self._random.choice(["div", "div", "form"])
            body = _render_element(tag, body, self._random.choice(_PAGE_STATES))
        return self._random.choices(
            [body, article, self._prose(), top_html + bottom_html], [88, 4, 4, 4]
        )[0]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, render) -> str:
        return render() if self._chance(probability) else ""

    def _several(self, max_count: int, render, min_count: int = 1) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, median_words: float, marker: str = _CLUTTER_MARK) -> str:
        count = max(1, round(median_words * self._random.lognormvariate(0, 0.8)))
        return " ".join([marker * self._random.randint(2, 8)] * count)

    def _link(self, median_words: float = 2, marker: str = _CLUTTER_MARK) -> str:
        return f'<a href="/">{self._words(median_words, marker)}</a>'

    def _links(self, median_words: float = 1.3) -> str:
        if self._chance(0.7):
            return _render_element(
                "ul",
                self._several(
                    7, lambda: _render_element("li", self._link(median_words)), 2
                ),
            )
        return self._several(7, lambda: f"{self._link(median_words)} | ", 2)

    def _heading(self) -> str:
        return _render_element(self._random.choice(["h2", "h3", "h4"]), self._words(2))

    def _blurb(self, median_words: float) -> str:
        text = f"{self._words(median_words)} {self._maybe(0.4, self._link)}"
        return _render_element("p", text) if self._chance(0.6) else text

    def _wrap(self, inner: str) -> str:
        while self._chance(0.35):
            class_name = (
                "" if self._style == "bare" else self._random.choice(_WRAPPER_NAMES)
            )
            inner = _render_element("div", inner, class_name)
        return inner

    def _region(self, hint: Hint, inner: str) -> str:
        if self._style == "bare" or (
            hint != Hint.MAIN and self._chance(self._unmarked_clutter)
        ):
            return _render_element("div", inner)
        class_name = self._random.choice(HINT_WORDS[hint].split())
        if self._chance(0.25):
            class_name += self._random.choice(
                ["-content", "-body", "-text", " main", " post", "-box"]
            )
        if self._style == "semantic" and hint in _TAG_BY_HINT and self._chance(0.85):
            return _render_element(
                _TAG_BY_HINT[hint], inner, class_name if self._chance(0.3) else ""
            )
        return _render_element(
            self._random.choice(["div", "div", "section"]), inner, class_name
        )

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._words(2)
        inner = _render_element(
            self._random.choice(["h1", "div", "div", "p"]), site_name
        )
        inner += self._maybe(0.4, lambda: self._blurb(6)) + self._maybe(0.5, self._menu)
        return self._region(Hint.HEADER, inner + self._maybe(0.2, self._form))

    def _menu(self) -> str:
        return self._region(Hint.MENU, self._links())

    def _notice(self) -> str:
        return self._region(Hint.NOTICE, self._blurb(15))

    def _advert(self) -> str:
        return self._region(
            Hint.ADVERT, self._link(6) if self._chance(0.3) else self._blurb(9)
        )

    def _form(self) -> str:
        inner = self._maybe(0.4, self._heading) + self._blurb(8)
        return (
            _render_element("form", inner)
            if self._chance(0.7)
            else self._region(Hint.FORM, inner)
        )

    def _footer(self) -> str:
        inner = self._maybe(0.5, self._links) + self._several(
            2, lambda: self._blurb(12)
        )
        return self._region(Hint.FOOTER, self._wrap(inner))

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = (
                "article" if self._style == "semantic" and self._chance(0.5) else "div"
            )
            return _render_element(
                tag, _render_element("h3", self._link(6)) + self._blurb(15)
            )

        def render_widget() -> str:
            renderers = [
                lambda: self._links(4),
                lambda: self._blurb(25),
                lambda: self._several(3, render_teaser),
            ]
            return self._wrap(
                self._maybe(0.7, self._heading) + self._random.choice(renderers)()
            )

        return self._region(Hint.SIDEBAR, self._several(2, render_widget))

    def _comments(self) -> str:
        def render_comment() -> str:
            author = _render_element(
                "div", self._link() if self._chance(0.5) else self._words(3)
            )
            body = self._several(2, lambda: _render_element("p", self._words(30)))
            inner = self._maybe(0.7, lambda: author) + self._wrap(body)
            if self._style == "semantic" and self._chance(0.3):
                return _render_element("article", inner)
            if self._chance(0.6):
                return self._region(Hint.COMMENTS, inner)
            return _render_element(self._random.choice(["li", "div"]), inner)

        heading = self._maybe(0.7, self._heading)
        return self._region(Hint.COMMENTS, heading + self._several(5, render_comment))

    def _article(self) -> str:
        title = (
            self._link(7, ARTICLE_MARK)
            if self._chance(0.08)
            else self._words(7, ARTICLE_MARK)
        )
        title = self._maybe(
            0.9, lambda: _render_element("h1" if self._chance(0.85) else "h2", title)
        )
        prose, trailing_html = self._prose(), ""
        if self._style != "bare":
            if self._chance(0.2):
                title = self._region(Hint.HEADER, title)
            trailing_html = self._maybe(
                0.2, lambda: self._region(Hint.SHARING, self._links())
            )
            trailing_html += self._maybe(0.1, self._footer) + self._maybe(
                0.15, self._comments
            )
        if self._chance(0.3):
            prose = self._region(Hint.CONTENT, prose)
        hint = self._random.choices([Hint.ARTICLE, Hint.MAIN, Hint.CONTENT], [6, 2, 2])[
            0
        ]
        if self._chance(0.06):
            return _render_element(
                "div", title + self._region(hint, prose + trailing_html)
            )
        return self._region(hint, title + prose + trailing_html)

    def _prose(self) -> str:
        def render_text(median_words: float) -> str:
            return self._words(median_words, ARTICLE_MARK)

        def render_paragraph() -> str:
            words = render_text(self._typical_words if self._chance(0.85) else 3)
            if self._chance(0.25):
                words += f" {self._link(2, ARTICLE_MARK)} {render_text(self._typical_words / 2)}"
            tag = self._paragraph_tag
            return _render_element(tag, words) if tag else f"{words}<br><br>"

        def render_row() -> str:
            return _render_element(
                "tr", self._several(3, lambda: _render_element("td", render_text(2)), 2)
            )

        def render_boilerplate() -> str:
            if self._style == "bare" or self._chance(0.15):
                return _render_element(
                    "div", self._links(4) if self._chance(0.5) else self._link(7)
                )
            if self._chance(0.15):
                return _render_element(
                    "p", _render_element("span", self._words(8), "advert")
                )
            return self._random.choice(
                [self._advert, self._sidebar, self._form, self._notice]
            )()

        renderer_weights = {
            render_paragraph: 30,
            lambda: _render_element(self._random.choice(["h2", "h3"]), render_text(4))
            + render_paragraph(): 3,
            lambda: _render_element(
                "ul", self._several(5, lambda: _render_element("li", render_text(8)), 2)
            ): 2,
            lambda: _render_element("blockquote", render_paragraph()): 1,
            lambda: _render_element(
                self._random.choice(["pre", "blockquote"]), render_text(20)
            ): 1,
            lambda: _render_element(
                "figure", _render_element("figcaption", render_text(8))
            ): 1,
            lambda: _render_element("table", self._several(3, render_row)): 1,
            lambda: _render_element(
                "section",
                _render_element("h2", render_text(4))
                + self._several(3, render_paragraph),
            ): 2,
            render_boilerplate: 3,
        }
        count = self._random.choice(
            [2, 4, 8] if self._style == "bare" else [0, 1, 2, 4, 8, 20]
        )
        renderers = self._random.choices(
            list(renderer_weights), list(renderer_weights.values()), k=count
        )
        return render_paragraph() + "".join(render() for render in renderers)
