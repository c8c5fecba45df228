"""Synthetic labelled pages for training the default block classifier.

Pages are assembled from typical article page sections in five common markup styles. The classifier
uses only counts and structure, so the text is a placeholder: `story` in the article and `other`
everywhere else. Hand-labelled pages from the target crawl can be used instead.
"""

from collections.abc import Iterator
from random import Random

from laudaria.llm.html.blocks import extract_text_blocks

NUM_EXAMPLE_PAGES = 500

_STORY, _OTHER = "story", "other"
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "notice": 'div class="cookie"',
    "advert": 'div class="ad"',
    "article": "article",
    "sidebar": "aside",
    "comments": 'section id="comments"',
    "comment": "article",
    "form": "form",
    "footer": "footer",
}

# Opening tag of each page section, by markup style. Sections without a tag are emitted unwrapped.
_MARKUP_STYLES = {
    "semantic": _SEMANTIC_TAGS,
    "named": {part: f'div class="{part}"' for part in _SEMANTIC_TAGS},
    "anonymous": dict.fromkeys(_SEMANTIC_TAGS, "div") | {"form": "form"},
    "table": dict.fromkeys(_SEMANTIC_TAGS, "td") | {"comment": "div", "form": "form"},
    "flat": {"form": "form"},
}


def generate_example_pages(
    num_pages: int = NUM_EXAMPLE_PAGES, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield (html, main block texts) pairs. The output is deterministic for a given seed."""
    rng, styles = Random(seed), list(_MARKUP_STYLES)
    for index in range(num_pages):
        page = _PageGenerator(rng, styles[index % len(styles)]).page()
        yield page, [text for text, _ in extract_text_blocks(page) if _STORY in text]


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._tags = dict(_MARKUP_STYLES[style])
        if style in ("semantic", "named"):
            # Real pages use descriptive markup for only some of their sections.
            self._tags |= {
                part: "div" for part in _SEMANTIC_TAGS if self._sometimes(0.25)
            }

    def page(self) -> str:
        article = self._part("article", self._article())
        if self._sometimes(0.08):
            return article
        before = [self._part("menu", self._menu())]
        after = [
            self._part(
                "footer", self._prose(3, 30) + self._links(" ") * self._sometimes(0.5)
            )
        ]
        if self._style == "flat":
            # Only length and neighbouring blocks distinguish these blocks from the article.
            before.insert(0, self._label() + self._menu() + self._label())
            after = [self._menu(), self._label(), self._menu(), self._label()]
        else:
            for part, content in self._extras():
                target = (
                    before
                    if part == "header" or (part != "comments" and self._sometimes(0.4))
                    else after
                )
                target.insert(0, self._part(part, content))
            if len(after) > 1 and self._sometimes(0.3):
                article = f'<div id="content">{article}{after.pop(0)}</div>'
        body = "".join([*before, article, *after])
        wrapper = (
            "table"
            if self._style == "table"
            else self._random.choice(["div", "div", "span"])
        )
        return f"<html><body><{wrapper}>{body}</{wrapper}></body></html>"

    def _extras(self) -> list[tuple[str, str]]:
        comments = (
            self._part("comment", self._link() + self._prose(4, 70))
            for _ in self._times(1, 6)
        )
        optional_parts = {
            "header": f"<h1>{self._link()}</h1>" * self._sometimes(0.3)
            + self._prose(2, 10),
            "notice": f"<p>{self._words(_OTHER, 10, 45)} {self._link() * self._sometimes(0.5)}</p>",
            "advert": self._words(_OTHER, 3, 25),
            "sidebar": f"<h3>{self._words(_OTHER, 1, 3)}</h3>{self._menu()}{self._prose(8, 50)}",
            "form": f"<label>{self._words(_OTHER, 1, 15)}</label><input>",
            "comments": f"<h3>{self._words(_OTHER, 1, 3)}</h3>{''.join(comments)}",
        }
        return [item for item in optional_parts.items() if self._sometimes(0.6)]

    def _article(self) -> str:
        is_marked = self._tags.get("article") not in (None, "div", "td")
        headline = f"<h1>{self._words(_STORY, 1, 14)}</h1>" * self._sometimes(0.85)
        if is_marked and self._sometimes(0.2):
            headline = f"<header>{headline}{self._prose(2, 8)}</header>"
        if is_marked and self._sometimes(0.2):
            return f"{headline}<p>{self._words(_STORY, 1, 12)}</p>"
        blocks = [self._story_block() for _ in self._times(1, 10)] + [
            f"<p>{self._words(_STORY, 60, 200)}</p>"
        ]
        self._random.shuffle(blocks)
        body = "".join(blocks)
        nested_layouts = [
            f"<div>{body}</div>",
            "".join(f"<div>{block}</div>" for block in blocks),
            "".join(
                f"<section>{''.join(half)}</section>"
                for half in (blocks[::2], blocks[1::2])
            ),
        ]
        is_nested = self._style != "flat" and self._sometimes(0.3)
        return headline + (self._random.choice(nested_layouts) if is_nested else body)

    def _story_block(self) -> str:
        def make_text(min_words: int, max_words: int) -> str:
            return self._words(_STORY, min_words, max_words)

        block_weights = {
            f"<p>{make_text(15, 150)}</p>": 8,
            f"<p>{make_text(1, 14)}</p>": 3,
            f"<p>{make_text(3, 40)} <a href=#>{make_text(1, 6)}</a> {make_text(1, 9)}</p>": 3,
            f"<h2>{make_text(1, 8)}</h2>": 2,
            f"<ul><li>{make_text(1, 15)}<li>{make_text(1, 15)}</ul>": 1,
            f"<blockquote><p>{make_text(5, 40)}</p></blockquote>": 1,
            f"<table><tr><td>{make_text(1, 4)}<td>{make_text(1, 4)}</table>": 1,
            f'<div class="ad">{self._words(_OTHER, 2, 25)}</div>': 1,
            f"<aside>{self._prose(1, 30)}{self._menu() * self._sometimes(0.5)}</aside>": 1,
            self._menu(): 1,
        }
        return self._random.choices(list(block_weights), list(block_weights.values()))[
            0
        ]

    def _menu(self) -> str:
        return self._random.choice(
            [f"<ul><li>{self._links('<li>')}</ul>", f"<p>{self._links(' | ')}</p>"]
        )

    def _label(self) -> str:
        return f"<p>{self._words(_OTHER, 1, 9)}</p>"

    def _part(self, part: str, content: str) -> str:
        tag = self._tags.get(part)
        return f"<{tag}>{content}</{tag.split()[0]}>" if tag else content

    def _links(self, separator: str) -> str:
        return separator.join(self._link() for _ in self._times(3, 6))

    def _link(self) -> str:
        return f"<a href=#>{self._words(_OTHER, 1, self._random.choice([2, 9]))}</a>"

    def _prose(self, min_words: int, max_words: int) -> str:
        # Comments and legal notices are occasionally as long as an article paragraph.
        return f"<p>{self._words(_OTHER, min_words, max_words * (4 if self._sometimes(0.1) else 1))}</p>"

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability
