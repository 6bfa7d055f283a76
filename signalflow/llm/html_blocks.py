"""Split a web page into flat text blocks and compute shallow features for each block."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "in_margin",
    "in_article",
    "beside_article",
)

# Inline elements do not end a block, void elements are empty, and non-text content is skipped.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Elements implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a tag's name, class, id or role. Articles in secondary content are never main text.
_SECONDARY_CONTENT_HINTS = frozenset(
    """aside comment comments complementary contentinfo disqus footer nav navigation recommended
    related replies""".split()
)
_BOILERPLATE_HINTS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs consent cookie cookies
    dialog form masthead menu modal navbar newsletter notice pagination popup promo share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_HINTS = frozenset("article content entry main post story".split())
# Modifier classes like `has-sidebar` or `tag-social` do not describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|replies|responses)(?: \(\d+\))?:?"
    r"|(?:add|leave|post) a (?:comment|reply):?",
    re.IGNORECASE,
)
# Minimum word count for a block to be treated as body text rather than a title or byline.
_PARAGRAPH_WORDS = 25

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class BlockContext(NamedTuple):
    """Context flags for a position in the page, derived from its enclosing elements."""

    unseen: bool = False
    side_part: bool = False
    margin: bool = False
    article: bool = False
    heading: bool = False


class Block(NamedTuple):
    text: str
    words: int
    linked_words: int
    zone: BlockContext


def split_blocks(page: str | None) -> list[Block]:
    """Split visible text at block-level tags, decoding entities and collapsing whitespace.

    A line break counts as a space. Unclosed elements close with their parent, unmatched end tags
    only end the current block, and unterminated markup consumes the rest of the page.
    """
    blocks, fragments, link_words = [], [], []
    stack = [("", BlockContext())]
    open_counts = Counter()
    in_link = False

    def close_element(tag: str) -> None:
        closed_tag = None
        while open_counts[tag] and closed_tag != tag:
            closed_tag = stack.pop()[0]
            open_counts[closed_tag] -= 1

    for text, is_end_tag, tag, attributes in _iter_tags(page or ""):
        parent, context = stack[-1]
        if not context.unseen and (text or tag == "br"):
            fragments.append(html.unescape(text) + " " * (tag == "br"))
            link_words += fragments[-1].split() if in_link else []
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag in ("", "br"):
            continue
        # Track an inline element only if it is hidden or nested in a hidden one with the same tag.
        if tag in _INLINE_TAGS and not open_counts[tag] and not _is_hidden(attributes):
            continue
        ends_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if fragments and ends_block and (not context.unseen or parent in _INLINE_TAGS):
            if words := "".join(fragments).split():
                blocks.append(
                    Block(
                        " ".join(words),
                        len(words),
                        len(link_words[: len(words)]),
                        context,
                    )
                )
                in_link = False
            fragments, link_words = [], []
        if is_end_tag:
            close_element(tag)
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (parent == "p" and ends_block) or (
                parent == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                close_element(parent)
            stack.append((tag, _child_context(stack[-1][1], tag, attributes)))
            open_counts[tag] += 1
    return list(_mark_comment_blocks(blocks))


def block_features(blocks: list[Block]) -> np.ndarray:
    """Build a page's feature matrix, with one row of `FEATURES` per block."""
    has_article = any(block.zone.article and not block.zone.margin for block in blocks)
    text_features = [
        (0, 0.0),
        *((b.words, b.linked_words / b.words) for b in blocks),
        (0, 0.0),
    ]
    contexts = [block.zone for block in blocks]
    context_features = [
        (c.heading, c.margin, c.article, has_article and not c.article)
        for c in contexts
    ]
    rows = [
        sum(parts, ())
        for parts in zip(
            text_features[1:], text_features, text_features[2:], context_features
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and scripts have an empty tag name."""
    page = _OVERLONG_CHAR_REFERENCE.sub("�", page)
    position = 0
    for markup in _MARKUP.finditer(page):
        _, slash, tag, attributes = markup.groups("")
        yield page[position : markup.start()], bool(slash), tag.lower(), attributes
        position = markup.end()
    yield page[position:], True, "html", ""


def _mark_comment_blocks(blocks: list[Block]) -> Iterator[Block]:
    """Mark untagged reader comments as boilerplate, based on their heading after the body text."""
    seen_body_text = in_comments = False
    for block in blocks:
        context = block.zone
        if seen_body_text and not (
            context.article or context.margin or block.linked_words
        ):
            in_comments = (
                in_comments or _COMMENTS_HEADING.fullmatch(block.text) is not None
            )
        seen_body_text = seen_body_text or (
            block.words >= _PARAGRAPH_WORDS and not context.margin
        )
        is_comment = in_comments and not context.article
        yield (
            block._replace(zone=context._replace(margin=True)) if is_comment else block
        )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }


@lru_cache(maxsize=4096)
def _is_hidden(attributes: str) -> bool:
    values = _parse_attributes(attributes)
    return (
        "hidden" in values or _HIDING_STYLE.search(values.get("style", "")) is not None
    )


@lru_cache(maxsize=4096)
def _child_context(outer: BlockContext, tag: str, attributes: str) -> BlockContext:
    values = _parse_attributes(attributes)
    hint_text = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hints = (
        {tag}
        if tag in ("html", "body", "main")
        else {tag, *re.findall("[a-z]+", hint_text)}
    )
    is_secondary = outer.side_part or not hints.isdisjoint(_SECONDARY_CONTENT_HINTS)
    is_page_header = "header" in hints and not outer.article
    inherits_boilerplate = outer.margin and tag not in ("article", "main")
    return BlockContext(
        unseen=outer.unseen or _is_hidden(attributes) or tag in _NON_TEXT_TAGS,
        side_part=is_secondary,
        margin=is_secondary
        or is_page_header
        or inherits_boilerplate
        or not hints.isdisjoint(_BOILERPLATE_HINTS),
        article=outer.article or not hints.isdisjoint(_ARTICLE_HINTS),
        heading=re.fullmatch("h[1-6]", tag) is not None,
    )
