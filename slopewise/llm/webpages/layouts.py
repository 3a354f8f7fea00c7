"""Generate labelled synthetic training pages by filling random layouts with corpus words.

Crawled pages have no block labels, and those that mark their article with a tag are not
representative of those that do not. Here each region is marked by a tag, by a class name, or not at
all, so the labeller also learns from order, length and link density. All regions sample from the
same words.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from slopewise.llm.webpages import markup
from slopewise.llm.webpages.blocks import Block, split_blocks

# Boilerplate phrases for the regions around an article.
PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Skip to content", "Next page"),
    "footer": (
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Copyright ©",
    ),
    "related": ("Related articles", "Read more", "Most popular", "Share this"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all",
        "Please enable scripts.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Sign in", "Your email", "Search", "Send"),
    "comments": ("Comments", "Reply", "says:", "2 days ago", "Leave a comment"),
}

_MAIN_TEXT_MARKER = "\ue000"
_TAG_BY_REGION = {region: tag for tag, region in markup.REGION_TAGS.items()}
_STYLES = ("tagged", "named", "bare")


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their main-text labels."""
    blocks = split_blocks(_PageGenerator(words, rng).page())
    labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._style = rng.choice(_STYLES)
        self._paragraph_tag = rng.choice(("p", "p", "p", "div"))
        (self._prose_form,) = rng.choices(
            (None, "<div><p>{}</div>", "{}<br><br>"), (8, 1, 1)
        )

    def page(self) -> str:
        page_top = self._some(
            self._header, self._menu, self._notice, self._advert, chance=0.6
        )
        after_article = self._some(
            self._related, self._comments, self._form, self._advert, chance=0.4
        )
        main_column = self._article() + after_article
        if self._chance(0.4):
            main_column = self._region(
                "content", self._some(self._menu, chance=0.2) + main_column
            )
        columns = [main_column, self._some(self._sidebar, chance=0.5)]
        self._random.shuffle(columns)
        content = "".join(columns)
        page_bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.2
        )
        if self._chance(0.1):
            cells = [self._links(3, "menu"), self._article(is_boxed=self._chance(0.3))]
            self._random.shuffle(cells)
            content = f"<table><tr><td>{'<td>'.join(cells)}"
            page_bottom = f"<tr><td>{self._text(3, 30, 'footer')}</table>"
        wrappers = (
            "{}",
            "<div>{}</div>",
            '<div class="with-sidebar">{}</div>',
            "<form>{}</form>",
        )
        (wrapper,) = self._random.choices(wrappers, (12, 8, 1, 1))
        return f"<html><body>{wrapper.format(page_top + content + page_bottom)}"

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance

    def _some(self, *builders, chance: float) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(chance))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, region: str | None = None) -> str:
        if region and self._chance(0.3):
            return self._random.choice(PHRASES[region])
        start = self._random.randrange(len(self._words))
        length = round(min_words * (max_words / min_words) ** self._random.random())
        text = escape(
            " ".join(self._words[start : start + length]).replace(
                _MAIN_TEXT_MARKER, "?"
            )
        )
        return text + "." * self._chance(0.8 if max_words > 12 else 0.2)

    def _region(
        self, region: str, inner_html: str, styles: Sequence[str] = _STYLES
    ) -> str:
        use_page_style = self._style in styles and self._chance(0.8)
        style = self._style if use_page_style else self._random.choice(styles)
        inner_html = f"<div>{inner_html}</div>" if self._chance(0.15) else inner_html
        if style == "tagged" and region in _TAG_BY_REGION:
            return f"<{_TAG_BY_REGION[region]}>{inner_html}</{_TAG_BY_REGION[region]}>"
        class_name = (
            "" if style == "bare" else self._random.choice(markup.REGION_WORDS[region])
        )
        if class_name and self._chance(0.15):
            class_name += self._random.choice(("-content", "-text", "-post", "-main"))
        tag = "section" if self._chance(0.15) else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _paragraph(self, text: str) -> str:
        return f"<{self._paragraph_tag}>{text}</{self._paragraph_tag}>"

    def _loose(self, text: str) -> str:
        return self._paragraph(text) if self._chance(0.5) else text

    def _heading(self, text: str, levels: str = "2334") -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.choice(levels), text)

    def _link(self, max_words: int, region: str) -> str:
        return f'<a href="/">{self._text(1, max_words, region)}</a> '

    def _links(self, max_words: int, region: str) -> str:
        if self._chance(0.3):
            return f"<div>{self._several(lambda: self._link(max_words, region), 2, 7)}</div>"
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words, region)}', 2, 7)}</ul>"

    def _menu(self) -> str:
        return self._region("menu", self._links(2, "menu"))

    def _header(self) -> str:
        site_name = (
            self._heading(self._text(1, 3), "12")
            if self._chance(0.4)
            else self._link(3, "menu")
        )
        subheader = self._some(
            lambda: self._paragraph(self._text(3, 14)), self._menu, chance=0.4
        )
        return self._region("header", site_name + subheader)

    def _footer(self) -> str:
        lines = self._several(lambda: self._loose(self._text(3, 40, "footer")), 1, 2)
        links = self._some(lambda: self._links(3, "footer"), chance=0.4)
        return self._region("footer", links + lines)

    def _notice(self, styles: Sequence[str] = _STYLES) -> str:
        button = f"<button>{self._text(1, 2, 'notice')}</button>" * self._chance(0.6)
        return self._region(
            "notice", self._loose(self._text(6, 40, "notice")) + button, styles
        )

    def _advert(self, styles: Sequence[str] = _STYLES) -> str:
        if self._chance(0.3):
            return self._region("advert", self._loose(self._link(20, "advert")))
        return self._region("advert", self._loose(self._text(1, 50, "advert")), styles)

    def _related(self) -> str:
        heading = self._heading(self._text(1, 4, "related")) * self._chance(0.7)
        return self._region("related", heading + self._links(12, "related"))

    def _form(self) -> str:
        prompt, label, submit = (
            self._text(1, max_words, "form") for max_words in (25, 3, 2)
        )
        field = self._random.choice(
            ("<input>", f"<select><option>{label}<option>{submit}</select>")
        )
        fields = f"{self._paragraph(prompt)}<label>{label}</label>{field}<button>{submit}</button>"
        return self._region("form", fields, ("tagged", "named"))

    def _sidebar(self, styles: Sequence[str] = _STYLES) -> str:
        def build_teaser() -> str:
            title = (
                self._link(8, "related")
                if self._chance(0.6)
                else self._text(1, 4, "related")
            )
            return self._heading(title) + self._paragraph(self._text(6, 50))

        inner_html = self._several(build_teaser, 0, 3) + self._some(
            self._related, self._advert, chance=0.7
        )
        return self._region("sidebar", inner_html, styles)

    def _comments(self, styles: Sequence[str] = _STYLES) -> str:
        style_tag = "article" if self._style == "tagged" else "div"
        tag = self._random.choice(("div", "div", "li", style_tag))
        has_author, has_reply, is_linked = (
            self._chance(chance) for chance in (0.7, 0.4, 0.5)
        )
        body_template = self._random.choice(
            ("{}", "{}", '<div class="comment-text">{}</div>')
        )
        body_template = "{}" if self._style == "bare" else body_template

        def build_comment() -> str:
            author = (
                self._link(2, "comments") if is_linked else self._text(1, 4, "comments")
            )
            body = self._several(
                lambda: self._paragraph(self._text(4, 90)), 1, 1 + self._chance(0.3)
            )
            reply = self._link(1, "comments") * has_reply
            return f"<{tag}>{f'<div>{author}</div>' * has_author}{body_template.format(body)}{reply}</{tag}>"

        heading = self._heading(self._text(1, 3, "comments")) * self._chance(0.7)
        return self._region(
            "comments", heading + self._several(build_comment, 1, 6), styles
        )

    def _main(self, min_words: int, max_words: int) -> str:
        return _MAIN_TEXT_MARKER + self._text(min_words, max_words)

    def _prose(self) -> str:
        link = f" {self._link(4, 'related')}{self._text(5, 30)}" * self._chance(0.15)
        text = self._main(*((1, 15) if self._chance(0.25) else (15, 250))) + link
        return (
            self._prose_form.format(text) if self._prose_form else self._paragraph(text)
        )

    def _article(self, is_boxed: bool = True) -> str:
        def build_row() -> str:
            return f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 8)}"

        explicit_styles = ("tagged", "named")
        builder_weights = {
            self._prose: 40,
            lambda: self._heading(self._main(1, 9)) + self._prose(): 5,
            lambda: f"<section>{self._heading(self._main(1, 9))}{self._prose()}</section>": 1,
            lambda: f"<ul>{self._several(lambda: '<li>' + self._main(1, 25), 2, 5)}</ul>": 2,
            lambda: f"<ol>{self._several(lambda: '<li>' + self._main(1, 25), 2, 5)}</ol>": 1,
            lambda: f"<dl><dt>{self._main(1, 3)}<dd>{self._main(3, 30)}</dl>": 0.5,
            lambda: f"<blockquote>{self._loose(self._main(5, 60))}</blockquote>": 2,
            lambda: f"<pre>{self._main(3, 40)}</pre>": 1,
            lambda: f"<figure><figcaption>{self._main(2, 15)}</figcaption></figure>": 0.5,
            lambda: f"<table><tr><th>{self._main(1, 3)}{self._several(build_row, 1, 3)}</table>": 1,
            lambda: self._advert(explicit_styles): 2,
            lambda: self._notice(explicit_styles): 0.5,
            lambda: self._sidebar(explicit_styles): 0.5,
            self._related: 1,
            self._form: 0.5,
        }
        n_parts = round(20 ** self._random.random()) - 1
        builders = self._random.choices(
            list(builder_weights), list(builder_weights.values()), k=n_parts
        )
        body = self._prose() + "".join(builder() for builder in builders)
        title = self._heading(self._main(1, 12), "1112") * self._chance(0.9)
        if not is_boxed:
            return title + body
        if self._style != "bare" and self._chance(0.3):
            body = self._region("content", body)
            body += self._some(lambda: self._comments(explicit_styles), chance=0.4)
            footer = self._region(
                "footer", self._loose(self._text(2, 15, "related")), explicit_styles
            )
            inner_html = (
                self._region("header", title) + body + footer * self._chance(0.4)
            )
            return self._region("article", inner_html, explicit_styles)
        return self._region(
            self._random.choice(("article", "article", "content")), title + body
        )
