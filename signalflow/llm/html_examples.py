"""A small set of synthetic pages with known main text, generated from common layouts.

These train the default block classifier. Pages use semantic tags, descriptive class names or
neither, so the tree learns to fall back on word count and link density. Half of the pages with
class names mark only their boilerplate and leave the article in a plain element.
"""

import random
from collections.abc import Iterator

_SEMANTIC_LAYOUT = {
    "header": "header",
    "menu": "nav",
    "main": "article",
    "side": "aside",
    "advert": "div class=ad",
    "comments": "section id=comments",
    "footer": "footer",
}
_NAMED_DIV_LAYOUT = {
    "header": "div id=header",
    "menu": "div class=menu",
    "main": "div class=content",
    "side": "div class=sidebar",
    "advert": "div class=promo",
    "comments": "div class=comments",
    "footer": "div id=footer",
}
_NAMED_BOILERPLATE_LAYOUT = {
    role: tag for role, tag in _NAMED_DIV_LAYOUT.items() if role != "main"
}
_LAYOUTS = (
    _SEMANTIC_LAYOUT,
    _NAMED_DIV_LAYOUT,
    {},
    _SEMANTIC_LAYOUT,
    _NAMED_BOILERPLATE_LAYOUT,
    {},
)


def example_pages(count: int = 600, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs. Main text and boilerplate use different filler words."""
    rng = random.Random(seed)
    for i in range(count):
        yield _generate_page(rng, _LAYOUTS[i % len(_LAYOUTS)])


def _generate_page(rng: random.Random, layout: dict[str, str]) -> tuple[str, str]:
    main_blocks = []

    def make_section(role: str, *children: str) -> str:
        tag = layout.get(role, "div")
        return f"<{tag}>{''.join(children)}</{tag.split()[0]}>"

    def make_block(
        tag: str,
        min_words: int,
        max_words: int,
        link_density: float = 0,
        word: str = "other",
    ) -> str:
        words = [word] * round(min_words * (max_words / min_words) ** rng.random())
        n_linked = int(link_density * len(words))
        if word == "main":
            main_blocks.append(" ".join(words))
        return f"<{tag}><a href=x>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}</{tag}>"

    def make_links(max_words: int) -> str:
        items = range(rng.randint(2, 5))
        return "".join(make_block("li", 1, max_words, 1.0) for _ in items) + make_block(
            "li", 4, 30, 0.8
        )

    def maybe(markup: str, enabled: bool = True) -> str:
        return markup if enabled and rng.random() < 0.5 else ""

    has_hints = bool(layout)
    has_main_hint = "main" in layout
    has_header, has_menu, has_title = (rng.random() < 0.75 for _ in range(3))
    body = (
        [make_block("h1", 1, 16, has_main_hint and rng.random() < 0.2, "main")]
        if has_title
        else []
    )
    n_paragraphs = rng.randint(1, 7)
    for i in range(n_paragraphs):
        between_long_paragraphs = i % 2 and i + 1 < n_paragraphs
        if i % 2 == 0 and i and rng.random() < 0.3:
            body.append(make_block("h2", 1, 8, word="main"))
        min_words = 1 if has_main_hint or between_long_paragraphs else 17
        body.append(
            make_block("p", min_words, 200, rng.choice([0, 0, 0.1, 0.3, 0.5]), "main")
        )
        body.append(
            maybe(maybe(make_section("advert", make_block("p", 1, 60))), has_hints)
        )
    page = [
        make_section(
            "header", make_block("div", 1, 6), maybe(make_block("h2", 1, 40), has_hints)
        )
        * has_header,
        make_section("menu", make_links(2)) * has_menu,
        maybe(make_section("advert", make_block("p", 1, 60 if has_hints else 12))),
        maybe(make_block("div", 1, 80), has_main_hint),
        make_section("main", *body, maybe(make_links(10))),
        maybe(make_block("div", 1, 80), has_main_hint),
        maybe(
            make_section(
                "comments",
                make_block("h3", 1, 3),
                make_block("p", 1, 150),
                make_block("p", 1, 150),
            ),
            has_hints,
        ),
        maybe(
            make_section(
                "side",
                make_block("h3", 1, 3),
                make_links(8),
                maybe(make_block("p", 5, 60), has_hints),
            )
        ),
        maybe(make_links(2)),
        maybe(
            make_section(
                "footer", make_block("p", 1, 60 if has_hints else 14, rng.random() / 2)
            )
        ),
    ]
    return "".join(page), "\n\n".join(main_blocks)
