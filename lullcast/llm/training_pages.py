"""Automatically labelled training pages for the block labeller.

Real pages with article markup provide weak labels for the sites in the corpus. Synthetic pages,
generated from corpus text in random layouts, cover many more layouts, including ones without
semantic markup.
"""

import random
from collections.abc import Sequence
from html import escape

from lullcast.llm.html_blocks import Block, extract_leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]
# An HTML fragment and one label per block (True for main content).
_LabelledFragment = tuple[str, list[bool]]

# Maps each region kind to its HTML5 element and common class or id keywords.
REGIONS = {
    "article": ("article", "article body content entry main post story text"),
    "wrapper": (
        "main",
        "col container content inner layout main page row site wrap wrapper",
    ),
    "header": ("header", "banner brand header logo masthead top topbar"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager tags",
    ),
    "sidebar": (
        "aside",
        "complementary more popular rail related side sidebar teaser widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice popup",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement promo share social sponsor sponsored",
    ),
    "form": ("form", "contact form login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment comments discussion disqus replies reply responses thread",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
}
# Stock phrases for each boilerplate region.
_PHRASES = {
    "header": ("Skip to content", "Sign in", "Welcome"),
    "menu": ("Home", "About us", "Contact", "News", "Next page"),
    "sidebar": ("Related articles", "Most read", "You may also like", "Archive"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now", "Share this"),
    "form": ("Subscribe to our newsletter", "Search", "Your email", "Send"),
    "comments": ("Comments", "Reply", "Leave a comment", "2 days ago"),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use", "Imprint"),
}
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement aside breadcrumb comment comments consent cookie dialog footer "
    "form menu nav newsletter notice promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Page styles: the probabilities that a region uses its HTML5 element and a descriptive class.
_STYLES = ((1, 0), (1, 0.5), (0.5, 1), (0, 1), (0, 0.5), (0, 0))
_NEUTRAL_NAMES = ("article", "box", "content", "list", "main", "page", "post", "site")


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label non-boilerplate blocks inside `article` as main content.

    Return None unless those blocks share one container and the page also has other blocks.
    """
    labels = [
        "article" in block.path and _BOILERPLATE_NAMES.isdisjoint(block.path)
        for block in blocks
    ]
    containers = {
        block.element.container for block, is_main in zip(blocks, labels) if is_main
    }
    return (blocks, labels) if len(containers) == 1 and not all(labels) else None


def generate_page(texts: Sequence[str], rng: random.Random) -> LabelledPage:
    """Generate a page with a random layout, sampling both article and boilerplate from `texts`."""
    markup, labels = _PageGenerator(texts, rng).page()
    return extract_leaf_blocks(markup), labels


class _PageGenerator:
    """Generates one synthetic page, with a markup style sampled once for the whole page."""

    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._texts, self._rng = texts, rng
        self._semantic, self._named = rng.choice(_STYLES)

    def page(self) -> _LabelledFragment:
        top_regions = self._some(notice=0.25, header=0.5, menu=0.8, advert=0.3)
        main_regions = [
            self._article(),
            *self._some(advert=0.15, form=0.15, comments=0.4),
        ]
        columns = (
            [self._region("wrapper", main_regions)]
            if self._chance(0.3)
            else main_regions
        )
        columns.insert(
            self._rng.choice([0, len(columns)]),
            _concat_fragments(self._some(sidebar=0.5)),
        )
        if self._chance(0.12):
            cells = [_inside("td", [part]) for part in columns]
            columns = [_inside("table", [_inside("tr", cells)])]
        elif self._chance(0.5):
            columns = [self._region("wrapper", columns)]
        parts = (
            top_regions
            + columns
            + self._some(form=0.15, menu=0.15, footer=0.85, notice=0.15)
        )
        if self._chance(0.06):
            parts = (
                main_regions[:1]
                if self._chance(0.5)
                else self._prose(self._rng.randint(1, 5))
            )
        elif self._chance(0.3):
            parts = [self._region("wrapper", parts, "div")]
        return (
            _inside("html", [_inside("body", parts)])
            if self._chance(0.8)
            else _concat_fragments(parts)
        )

    def _article(self) -> _LabelledFragment:
        body = self._prose(int(self._rng.lognormvariate(1.4, 0.9)) + 1)
        while self._chance(0.25) and (self._semantic or self._named == 1):
            kind = self._rng.choice(
                ["advert", "advert", "sidebar", "form", "menu", "notice"]
            )
            body.insert(self._rng.randint(0, len(body)), self._furniture(kind))
        if self._chance(0.3):
            tag, size = self._rng.choice(["div", "section"]), self._rng.choice(
                [1, 3, 5, len(body)]
            )
            sections = (
                body[start : start + size] for start in range(0, len(body), size)
            )
            body = [self._region("article", section, tag) for section in sections]
        title = [
            self._leaf(self._rng.choice(["h1", "h1", "h2"]), self._words(12), True)
        ]
        if self._chance(0.15 * self._semantic):
            title = [_inside("header", title)]
        trailing_regions = (
            self._some(comments=0.15, footer=0.1)
            if self._semantic or self._named == 1
            else []
        )
        tag = "main" if self._chance(0.2 * self._semantic) else None
        return self._region(
            "article", title * self._chance(0.85) + body + trailing_regions, tag
        )

    def _prose(self, count: int) -> list[_LabelledFragment]:
        default_tag = self._rng.choice(["p"] * 6 + ["div", "br"])
        tags = [default_tag] * 24 + [
            "h2",
            "h2",
            "h3",
            "ul",
            "ol",
            "blockquote",
            "pre",
            "table",
        ]
        return [self._paragraph(self._rng.choice(tags)) for _ in range(count)]

    def _paragraph(self, tag: str) -> _LabelledFragment:
        if tag in ("ul", "ol", "table"):
            item_tag = "td" if tag == "table" else "li"
            count = self._rng.randint(1, 5)
            items = [self._leaf(item_tag, self._words(30), True) for _ in range(count)]
            return _inside(tag, [_inside("tr", items)] if tag == "table" else items)
        text = self._words(8 if tag in ("h2", "h3") or self._chance(0.1) else 2000)
        if self._chance(0.15):
            text += f' <a href="/">{self._words(4)}</a> {self._words(40)}'
        if self._chance(0.15):
            emphasis = self._rng.choice(["b", "em", "i", "span", "strong"])
            text = f"<{emphasis}>{text}</{emphasis}>"
        return (f"{text}<br>", [True]) if tag == "br" else self._leaf(tag, text, True)

    def _furniture(self, kind: str) -> _LabelledFragment:
        def make_line(
            tags: str, max_words: int, stock_probability: float = 0.25
        ) -> _LabelledFragment:
            use_stock_phrase = self._chance(stock_probability)
            text = (
                self._rng.choice(_PHRASES[kind])
                if use_stock_phrase
                else self._words(max_words)
            )
            return self._leaf(self._rng.choice(tags.split()), text, False)

        def make_links(max_words: int) -> _LabelledFragment:
            links = [make_line("a", max_words) for _ in range(self._rng.randint(1, 8))]
            if self._chance(0.3):
                return self._leaf(
                    "div", " | ".join(markup for markup, _ in links), False
                )
            return _inside("ul", [_inside("li", [link]) for link in links])

        def make_comment(tag: str, has_author: bool) -> _LabelledFragment:
            lines = [make_line("div h4 p", 3)] * has_author + [
                make_line("p p div", 120, 0)
            ]
            return (
                self._region(kind, lines, tag)
                if self._chance(0.5)
                else _inside(tag, lines)
            )

        heading = [make_line("h2 h3 h4 div", 4)] * self._chance(0.5)
        paragraphs = [
            make_line("p div", 80) for _ in range(self._rng.choice([0, 1, 1, 2]))
        ]
        if kind == "menu":
            parts = [make_links(2)]
        elif kind == "header":
            parts = [make_line("h1 h2 div", 4), *paragraphs[:1]] + [
                make_links(2)
            ] * self._chance(0.4)
        elif kind == "form":
            parts = [
                *paragraphs,
                make_line("label", 5),
                ("<input>", []),
                make_line("button", 2),
            ]
        elif kind == "comments":
            tag = self._rng.choice(["div", "div", "li", "article"])
            has_author = self._chance(0.7)
            parts = heading + [
                make_comment(tag, has_author) for _ in range(self._rng.randint(1, 6))
            ]
        elif kind == "sidebar":
            parts = (
                heading
                + paragraphs
                + [make_links(10)] * (not paragraphs or self._chance(0.6))
            )
        elif self._chance(0.5):
            parts = [(self._words(60), [False])]
        else:
            parts = [
                make_line("p div", 40),
                make_links(3) if kind != "notice" else make_line("button", 2),
            ]
        return self._region(kind, parts)

    def _region(
        self, kind: str, parts: list[_LabelledFragment], tag: str | None = None
    ) -> _LabelledFragment:
        element, keywords = REGIONS[kind]
        is_semantic = self._chance(self._semantic)
        # These three have no dedicated element, so even semantic markup identifies them by class.
        needs_class = is_semantic and kind in ("advert", "comments", "notice")
        tag = tag or (
            element
            if is_semantic and not (needs_class and self._chance(0.7))
            else "div"
        )
        class_parts = []
        if needs_class or self._chance(self._named):
            class_parts = [self._rng.choice(keywords.split())]
            if self._chance(0.25):
                class_parts.append(self._rng.choice(_NEUTRAL_NAMES))
        elif self._chance(0.5):
            class_parts = [
                "".join(self._rng.choices("bcdfgkmxz", k=self._rng.randint(1, 3)))
            ]
        return _inside(tag, parts, f' class="{"-".join(class_parts)}"')

    def _some(self, **probabilities: float) -> list[_LabelledFragment]:
        return [
            self._furniture(kind)
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]

    def _leaf(self, tag: str, text: str, is_main: bool) -> _LabelledFragment:
        return _inside(tag, [(text, [is_main])])

    def _words(self, max_words: int) -> str:
        count = self._rng.randint(1, max_words)
        return escape(
            " ".join(self._rng.choice(self._texts).split(maxsplit=count)[:count])
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability


def _concat_fragments(parts: list[_LabelledFragment]) -> _LabelledFragment:
    return "".join(markup for markup, _ in parts), [
        label for _, labels in parts for label in labels
    ]


def _inside(
    tag: str, parts: list[_LabelledFragment], attributes: str = ""
) -> _LabelledFragment:
    markup, labels = _concat_fragments(parts)
    return f"<{tag}{attributes}>{markup}</{tag}>", labels
