"""Generate synthetic pages with random layouts, as data augmentation for the extractor."""

import random
from collections.abc import Callable, Sequence
from html import escape

# Tags and class names that sites commonly use for each part of a page.
PAGE_PARTS = {
    "article": (
        "article article article main",
        "article content entry main-content post story",
    ),
    "body": ("section div", "article-body entry-content post-text prose"),
    "main": ("main", "container content main page-content wrapper"),
    "wrapper": ("div", "container has-sidebar layout page row site with-comments wrap"),
    "title": ("header", "article-header entry-header headline post-title"),
    "header": ("header", "header masthead site-header top topbar"),
    "menu": ("nav", "breadcrumbs main-menu menu navbar pagination tags"),
    "sidebar": ("aside", "popular related related-posts side sidebar widget"),
    "notice": (
        "div aside dialog",
        "alert consent cookie-banner cookie-notice modal notice",
    ),
    "advert": ("div aside", "ad ad-slot ads advertisement banner promo sponsored"),
    "action": ("form", "login newsletter search share social subscribe"),
    "comments": ("section div", "comment-list comments discussion replies responses"),
    "comment": ("article div", "comment comment-body comment-content post reply"),
    "footer": ("footer", "bottom colophon copyright foot footer site-footer"),
}
# Parts with no dedicated HTML element, so even sites with semantic markup give them a class.
_PARTS_REQUIRING_CLASS = {"notice", "advert", "comments"}
# Parts that poorly structured sites render without an enclosing element.
_OPTIONALLY_MARKED_PARTS = {"menu", "footer"}
# Secondary class names that make content resemble boilerplate, and vice versa.
_STATE_CLASS_NAMES = (
    "ad-free comments-open has-sidebar no-ads nav-closed share-enabled tag-news widget"
)
_FILLER_CLASS_NAMES = "body content entry inner main post text"


def generate_page(words: Sequence[str], rng: random.Random) -> tuple[str, str]:
    """Generate a random page from ``words`` and return its HTML and main text."""
    page = _PageGenerator(words, rng)
    return page.html(), "\n".join(page.main_text)


class _PageGenerator:
    """Builds one random page, marking its parts with semantic tags, classes, both or neither."""

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self.words, self.random = words, rng
        self.uses_elements = rng.choice([0, 0, 0.5, 1, 1])
        self.uses_names = rng.choice([0, 0.5, 1, 1])
        self.carelessness = rng.choice([0, 0, 0.25, 1])
        self.paragraph_words = rng.choice([4, 15, 40, 40, 80])
        self.paragraph_tag = rng.choice(["p"] * 8 + ["div", "br"])
        self.main_text: list[str] = []
        self.phrases = 0

    def html(self) -> str:
        if self.chance(0.1):
            # The article has no wrapper, so unmarked elements after it would look like its sections.
            article = self.article()
            after = self.maybe(0.4, lambda: self.comments(marked=True))
        else:
            article = self.part("article", self.article())
            after = self.maybe(0.4, self.comments) + self.clutter(0.15)
        column = self.maybe(0.1, self.menu) + self.maybe(0.15, self.advert) + article
        column = (
            self.part("main", column + after) if self.chance(0.4) else column + after
        )
        columns = [column, self.maybe(0.5, self.sidebar)]
        self.random.shuffle(columns)
        top = (
            self.maybe(0.6, self.header)
            + self.maybe(0.7, self.menu)
            + self.clutter(0.25)
        )
        bottom = (
            self.clutter(0.1)
            + self.maybe(0.85, self.footer)
            + self.maybe(0.15, self.notice)
        )
        body = self.maybe(0.15, self.notice) + self.wrapped(
            self.grid(top, columns, bottom)
        )
        if self.chance(0.04):
            return article
        return f"<form>{body}</form>" if self.chance(0.02) else body

    def grid(self, top: str, columns: Sequence[str], bottom: str) -> str:
        """Arrange the page parts, occasionally using a legacy table layout."""
        if self.chance(0.9):
            return top + self.wrapped("".join(columns)) + bottom
        rows = (
            "".join(f"<td>{cell}</td>" for cell in row)
            for row in ([top], columns, [bottom])
        )
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"

    def article(self) -> str:
        tag = self.random.choice(["h1"] * 5 + ["h2"])
        title = self.maybe(0.9, lambda: f"<{tag}>{self.kept(7)}</{tag}>")
        if title and self.chance(0.15):
            title = self.part("title", title)
        if self.chance(0.15):
            body = "".join(self.section() for _ in range(self.random.randint(2, 4)))
        else:
            body = self.blocks(self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 30]))
        if self.chance(0.3):
            body = self.part("body", body)
        content = (
            title + self.maybe(0.05, self.insert) + body + self.maybe(0.15, self.insert)
        )
        return content + self.maybe(0.1, lambda: self.comments(marked=True))

    def section(self) -> str:
        heading = self.maybe(0.4, lambda: f"<h2>{self.kept(5)}</h2>")
        content = heading + self.blocks(self.random.choice([1, 2, 3, 6]))
        return self.part("body", content) + self.maybe(0.25, self.insert)

    def blocks(self, count: int) -> str:
        insert_prob = self.random.choice([0, 0, 0.15])
        return "".join(
            self.block() + self.maybe(insert_prob, self.insert) for _ in range(count)
        )

    def block(self) -> str:
        kind = self.random.choices(range(5), [40, 3, 2, 2, 1])[0]
        item_range = range(self.random.randint(1, 5))
        if kind == 1:
            return f"<h2>{self.kept(5)}</h2>"
        if kind == 2:
            length = self.random.choice([6, self.paragraph_words])
            return f"<ul>{''.join(f'<li>{self.kept(length)}</li>' for _ in item_range)}</ul>"
        if kind == 3:
            inner = self.random.choice(["{}", "<p>{}</p>"]).format(
                self.kept(self.paragraph_words)
            )
            return f"<blockquote>{inner}</blockquote>"
        if kind == 4:
            rows = (
                f"<tr><td>{self.kept(4)}</td><td>{self.kept(8)}</td></tr>"
                for _ in item_range
            )
            return f"<table>{''.join(rows)}</table>"
        text = self.kept(self.paragraph_words)
        tag = self.paragraph_tag
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def insert(self) -> str:
        """Generate in-article boilerplate that differs from the main text only in its markup."""
        name = self.random.choice(
            ["advert", "advert", "sidebar", "action", "notice", "footer"]
        )
        return self.part(
            name, self.links(2) if self.chance(0.3) else self.remark(12), marked=True
        )

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h2", "h1", "h1"])
        site_name = self.link(2) if self.chance(0.5) else self.phrase(2)
        extras = self.maybe(0.3, lambda: self.remark(8)) + self.maybe(0.5, self.menu)
        return self.part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def menu(self) -> str:
        return self.part("menu", self.links(1))

    def sidebar(self) -> str:
        def render_widget() -> str:
            content = self.links(5) if self.chance(0.6) else self.remark(25)
            return self.maybe(0.6, lambda: f"<h3>{self.phrase(2)}</h3>") + content

        widgets = (
            self.wrapped(render_widget()) for _ in range(self.random.randint(1, 3))
        )
        return self.part("sidebar", "".join(widgets))

    def comments(self, marked: bool = False) -> str:
        def render_comment() -> str:
            author = self.maybe(0.6, lambda: f"<div>{self.phrase(2)}</div>")
            return self.part("comment", author + self.remark(length))

        length = self.random.choice([10, 25, 60])
        render_entry = (
            render_comment
            if self.chance(0.8)
            else lambda: f"<p>{self.phrase(length)}</p>"
        )
        heading = self.maybe(0.6, lambda: f"<h3>{self.phrase(2)}</h3>")
        thread = "".join(render_entry() for _ in range(self.random.randint(1, 6)))
        return self.part(
            "comments", heading + thread + self.maybe(0.2, self.action), marked
        )

    def notice(self) -> str:
        return self.part(
            "notice", self.remark(18) + self.maybe(0.5, lambda: self.link(2))
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(8) if self.chance(0.3) else self.remark(10)
        )

    def action(self) -> str:
        return self.part("action", self.remark(8))

    def footer(self) -> str:
        copyright_sign = self.maybe(0.6, lambda: "&copy; ")
        line = self.random.choice(["{}", "<p>{}</p>"]).format(
            copyright_sign + self.phrase(12)
        )
        return self.part("footer", self.maybe(0.4, lambda: self.links(2)) + line)

    def clutter(self, prob: float) -> str:
        return "".join(
            self.maybe(prob, part) for part in (self.notice, self.advert, self.action)
        )

    def part(self, name: str, content: str, marked: bool = False) -> str:
        part_tag, classes = (
            self.random.choice(choices.split()) for choices in PAGE_PARTS[name]
        )
        is_main = name in ("article", "body", "main", "wrapper", "title")
        if self.chance(0.3 if is_main else 0.08):
            classes += " " + self.random.choice(
                (_STATE_CLASS_NAMES if is_main else _FILLER_CLASS_NAMES).split()
            )
        tag = part_tag if self.chance(self.uses_elements) else "div"
        is_generic = tag in ("div", "section")
        needs_class = is_generic and (
            marked or name in _PARTS_REQUIRING_CLASS and self.chance(0.7)
        )
        class_attr = (
            f' class="{classes}"' if needs_class or self.chance(self.uses_names) else ""
        )
        if (
            is_generic
            and not class_attr
            and name in _OPTIONALLY_MARKED_PARTS
            and self.chance(self.carelessness)
        ):
            return f"{content}<br>"
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def wrapped(self, content: str) -> str:
        if self.chance(0.03):
            return f"<table><tr><td>{content}</td></tr></table>"
        return (
            self.wrapped(self.part("wrapper", content)) if self.chance(0.3) else content
        )

    def links(self, length: int) -> str:
        links = [self.link(length) for _ in range(self.random.randint(1, 7))]
        if self.chance(0.4):
            line = self.random.choice([" ", " | "]).join(links)
            return self.random.choice(["{}", "<div>{}</div>", "<p>{}</p>"]).format(line)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def link(self, length: int) -> str:
        return f'<a href="/">{self.phrase(length)}</a>'

    def remark(self, length: int) -> str:
        if self.chance(0.4):
            return self.phrase(length)
        count = self.random.choice([1, 1, 2])
        return "".join(f"<p>{self.phrase(length)}</p>" for _ in range(count))

    def kept(self, length: int) -> str:
        """Record a new main text block and return its HTML, with occasional links or emphasis."""
        words = self.draw(length)
        self.main_text.append(" ".join(words))
        html_words = [escape(word) for word in words]
        while len(words) > 2 and self.chance(0.3):
            index = self.random.randrange(len(words))
            tag = self.random.choice(["a", "b", "em"])
            html_words[index] = f"<{tag}>{html_words[index]}</{tag}>"
        return " ".join(html_words)

    def phrase(self, length: int) -> str:
        return escape(" ".join(self.draw(length)))

    def draw(self, length: int) -> list[str]:
        """Sample about ``length`` consecutive words, appending a counter to keep blocks unique."""
        count = max(1, round(length * self.random.lognormvariate(-0.2, 0.7)))
        start = self.random.randrange(len(self.words))
        words = [
            self.words[(start + offset) % len(self.words)][:40]
            for offset in range(count)
        ]
        self.phrases += 1
        return [*words[:-1], f"{words[-1]}{self.phrases}"]

    def chance(self, prob: float) -> bool:
        return self.random.random() < prob

    def maybe(self, prob: float, render: Callable[[], str]) -> str:
        return render() if self.chance(prob) else ""
