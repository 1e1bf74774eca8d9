"""Training examples for the block labeller, generated from unannotated pages.

Pages with semantic article markup are labelled from that markup. Their paragraphs are also placed
in synthetic layouts with known labels, so the labeller generalises to pages without such markup.
"""

import random
from html import escape

from rentlens.llm.html_blocks import Block, split_blocks

Example = tuple[list[Block], list[bool]]

# The semantic tag and common class names or roles for each page section.
_PAGE_SECTIONS = {
    "article": ("article", "article content entry main post prose story text"),
    "advert": ("div", "ad ads adv advert advertisement banner promo sponsor sponsored"),
    "byline": ("div", "author byline date meta tags"),
    "comments": (
        "section",
        "comment comments discussion disqus replies reply responses thread",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "header": ("header", "brand hdr header logo masthead top topbar"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pagination share social",
    ),
    "notice": ("dialog", "alert consent cookie cookies gdpr modal notice popup"),
    "sidebar": (
        "aside",
        "aside complementary popular rail related side sidebar teaser widget",
    ),
}
# Generic class names that say nothing about an element's content.
_NEUTRAL_NAMES = (
    "block body box col container content inner item main page row text wrap".split()
)
# Common boilerplate phrases.
_UI_LABELS = "About|Accept|Contact|Home|Log in|Next|Privacy|Read more|Reply|Share|Subscribe".split(
    "|"
)
_BOILERPLATE_TEXTS = (
    "© All rights reserved.",
    "Sign up for our newsletter.",
    "This site uses cookies to improve your experience.",
)
_MAIN_CONTENT_TAGS = {"<article>", "<main>"}
_BOILERPLATE_TOKENS = {
    "<aside>",
    "<button>",
    "<dialog>",
    "<footer>",
    "<form>",
    "<nav>",
    "<select>",
}.union(
    *[
        names.split()
        for section, (_, names) in _PAGE_SECTIONS.items()
        if section not in ("article", "header")
    ]
)
_MAIN_CONTENT_MARKER = ""


def label_by_markup(blocks: list[Block]) -> list[bool]:
    """Flag blocks inside an article or main element whose path has no boilerplate tokens."""
    return [
        not _MAIN_CONTENT_TAGS.isdisjoint(block.path)
        and _BOILERPLATE_TOKENS.isdisjoint(block.path)
        for block in blocks
    ]


def generate_random_layout(paragraphs: list[str], rng: random.Random) -> Example:
    """Generate a labelled synthetic page, using ``paragraphs`` for both article and boilerplate."""
    blocks = split_blocks(_LayoutGenerator(paragraphs, rng).page())
    labels = [_MAIN_CONTENT_MARKER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(_MAIN_CONTENT_MARKER, ""))
        for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, paragraphs: list[str], rng: random.Random):
        self.paragraphs, self.rng = paragraphs, rng
        # Probabilities that a section uses its semantic tag and, if not, a descriptive class name.
        self.tagged, self.named = rng.choice(
            [(1, 1), (0.6, 1), (0.3, 1), (0, 1), (0, 0.8), (0, 0)]
        )

    def page(self) -> str:
        title = _MAIN_CONTENT_MARKER + self.prose(10)
        after_article = self.some("menu", "advert", "sidebar", "form", share=0.2)
        after_article += self.some("comments", share=0.6)
        column = self.maybe_boxed(
            self.some("advert", share=0.3) + self.article(title) + after_article
        )
        columns = [
            column,
            self.some("sidebar", share=0.6),
            self.some("menu", share=0.15),
        ]
        self.rng.shuffle(columns)
        if self.chance(0.1):
            columns = [
                "<table><tr>",
                *[f"<td>{column}</td>" for column in columns],
                "</table>",
            ]
        top = self.some("header", "menu", share=0.75) + self.some(
            "notice", "advert", share=0.3
        )
        bottom = self.some("footer", share=0.85) + self.some(
            "notice", "form", share=0.15
        )
        head = f"<title>{title if self.chance(0.7) else ''}</title>"
        return head + self.maybe_boxed(
            top + self.maybe_boxed("".join(columns)) + bottom
        )

    def article(self, title: str) -> str:
        heading = self.rng.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", "<div>{}</div>", ""]
        )
        header = heading.format(title) + self.some("byline", share=0.2 * self.named)
        if "<h1>" in header and self.chance(0.2 * self.tagged):
            header = f"<header>{header}</header>"
        default_template = self.rng.choice(
            ["<p>{}</p>"] * 5 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        passages = [
            self.passage(default_template)
            for _ in range(int(self.rng.triangular(1, 22, 1)))
        ]
        footer = self.some(
            "byline", "menu", "footer", "comments", share=0.1 * self.named
        )
        article = self.box(
            "article", header + self.maybe_boxed("".join(passages)) + footer
        )
        return f"<main>{article}</main>" if self.chance(0.3 * self.tagged) else article

    def passage(self, default_template: str) -> str:
        if self.named == 1 and self.chance(0.08):
            return self.part(
                self.rng.choice(["advert", "advert", "form", "notice", "sidebar"])
            )
        templates = (
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
            "<dl><dt>{}<dd>{}</dl>",
            "<figure><figcaption>{}</figcaption></figure>",
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<ol><li>{}<li>{}</ol>",
            "<pre><code>{}</code></pre>",
            "<section><h2>{}</h2><p>{}<p>{}</section>",
            "<table><tr><th>{}<td>{}<td>{}</table>",
            "<ul><li>{}<li>{}<li>{}</ul>",
        )
        template = default_template if self.chance(0.8) else self.rng.choice(templates)
        return template.format(*[self.main_text() for _ in range(template.count("{}"))])

    def main_text(self) -> str:
        text = (
            self.rng.choice(_BOILERPLATE_TEXTS) if self.chance(0.02) else self.prose()
        )
        templates = ["{}"] * 12 + [
            "<b>{}</b>",
            "<em>{}</em>",
            "<span>{}</span>",
            "{} <a>{}</a>",
        ]
        return self.rng.choice(templates).format(
            _MAIN_CONTENT_MARKER + text, self.prose(2)
        )

    def some(self, *sections: str, share: float) -> str:
        rendered = [self.part(section) for section in sections if self.chance(share)]
        return "".join(self.rng.sample(rendered, len(rendered)))

    def part(self, section: str) -> str:
        heading = (
            self.line(self.label(), "h2", "h3", "h4", "div") if self.chance(0.6) else ""
        )
        boilerplate = self.line(
            self.rng.choice([*_BOILERPLATE_TEXTS, *[self.prose(30)] * 4])
        )
        match section:
            case "advert":
                inner = self.line(self.prose()) + self.links(self.rng.randrange(2))
            case "byline":
                inner = self.line(self.prose(5))
            case "comments":
                author = self.rng.choice(
                    ["", "<a>{}</a>", "<b>{}</b>", "<div>{}</div>"]
                )
                tag = self.rng.choice(
                    ["div", "div", "li", "article" if self.tagged else "div"]
                )
                posts = [
                    author.format(self.prose(3)) + self.line(self.prose())
                    for _ in self.few()
                ]
                inner = heading + "".join(f"<{tag}>{post}</{tag}>" for post in posts)
            case "footer":
                inner = boilerplate + self.links(self.rng.choice([0, 0, 4]))
            case "form":
                inner = (
                    heading
                    + boilerplate
                    + self.line(self.label(), "button", "label", "option")
                )
            case "header":
                inner = self.line(self.label(), "a", "div", "h1") + self.line(
                    self.prose(12)
                )
            case "menu":
                inner = self.links(self.rng.randint(2, 8))
            case "notice":
                inner = boilerplate + self.line(self.label(), "a", "button")
            case _:
                teasers = [
                    self.line(self.prose()) for _ in self.few() if self.chance(0.4)
                ]
                inner = heading + self.links(self.rng.randrange(5)) + "".join(teasers)
        return self.box(section, self.maybe_boxed(inner))

    def box(self, section: str, inner: str) -> str:
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        tag = (
            semantic_tag
            if self.chance(self.tagged)
            else self.rng.choice(["div"] * 5 + ["section"])
        )
        has_class = self.chance(self.named if tag in ("div", "section") else 0.3)
        return f'<{tag} class="{self.rng.choice(class_names.split()) * has_class}">{inner}</{tag}>'

    def maybe_boxed(self, inner: str) -> str:
        class_name = self.rng.choice(_NEUTRAL_NAMES) * self.chance(0.7)
        tag = "main" if class_name == "main" and self.tagged else "div"
        return (
            f'<{tag} class="{class_name}">{inner}</{tag}>'
            if self.chance(0.35)
            else inner
        )

    def links(self, count: int) -> str:
        templates = [
            ("<ul>{}</ul>", "<li><a>{}</a>"),
            ("{}", "<a>{}</a> | "),
            ("{}", "<p><a>{}</a></p>"),
        ]
        list_template, item_template = self.rng.choice(templates)
        return list_template.format(
            "".join(item_template.format(self.label()) for _ in range(count))
        )

    def line(self, text: str, *tags: str) -> str:
        tag = self.rng.choice(tags or ("", "", "div", "p", "p", "span"))
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<br>"

    def label(self) -> str:
        return self.rng.choice(_UI_LABELS) if self.chance(0.4) else self.prose(5)

    def prose(self, max_words: int | None = None) -> str:
        """Return a randomly truncated paragraph, so length alone cannot identify a section."""
        n_words = self.rng.randint(1, max_words or self.rng.choice([8, 40, 200, 200]))
        return escape(
            " ".join(self.rng.choice(self.paragraphs).split(" ", n_words)[:n_words])
        )

    def few(self) -> range:
        return range(self.rng.randint(1, 6))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
