"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

Each page is split into a flat list of text blocks. A decision tree classifies each block as
content or boilerplate from its word count and link density, those of its two neighbours, and
hints from the enclosing tags.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.llm.arrays import text_chunks
from signalflow.llm.decision_tree import Tree
from signalflow.llm.html_blocks import FEATURES, block_features, split_blocks
from signalflow.llm.html_examples import example_pages

BLOCK_SEPARATOR = "\n\n"


def default_tree() -> Tree:
    """Fit the default block classifier on the synthetic `example_pages`."""
    return _fit(_labelled_blocks(example_pages()))


def fit_block_tree(examples: DataFrame, max_blocks: int = 50_000) -> Tree:
    """Fit a tree on a deterministic sample of up to `max_blocks` from pages (`html`, `main_text`).

    A block is labelled as content if it matches a paragraph of `main_text`. With no training
    examples, the tree keeps every block.
    """

    def label_blocks(batches):
        for batch in batches:
            for chunk in text_chunks(batch["html"]):
                table = _labelled_blocks(zip(*batch[chunk].to_pydict().values()))
                yield pa.record_batch(
                    {"block": pa.array(list(table), pa.list_(pa.float64()))}
                )

    pages = examples.select(
        F.make_valid_utf8("html").alias("html"), F.make_valid_utf8("main_text")
    )
    blocks = pages.mapInArrow(label_blocks, "block array<double>")
    sample = blocks.orderBy(F.xxhash64("block")).limit(max_blocks).toArrow()
    return _fit(np.array(sample["block"].to_pylist()).reshape(-1, len(FEATURES) + 1))


def main_text(html: Column | str, tree: Tree) -> Column:
    """Return the blocks classified as content, in page order and separated by blank lines."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for chunk in text_chunks(pages):
            page_blocks = [split_blocks(page) for page in pages[chunk].to_pylist()]
            is_content = iter(
                tree.predict(
                    np.concatenate([block_features(blocks) for blocks in page_blocks])
                )
            )
            paragraphs = (
                [block.text for block in blocks if next(is_content)]
                for blocks in page_blocks
            )
            texts.append(pa.array(map(BLOCK_SEPARATOR.join, paragraphs), pa.string()))
        return pa.concat_arrays(texts)

    return extract(F.make_valid_utf8(html))


def extract_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from the full `html`.

    Null or empty pages and pages without main text give an empty string. Each page is processed
    independently, so duplicate rows are preserved and there is no shuffle. An empty input gives an
    empty result.
    """
    return pages.withColumn("text", main_text("html", tree or default_tree()))


def _labelled_blocks(pages: Iterable[tuple[str | None, str | None]]) -> np.ndarray:
    """Build one training row per block: its features, then its label (1 for main text)."""
    tables = [np.empty((0, len(FEATURES) + 1))]
    for html, text in pages:
        main_paragraphs = {
            " ".join(paragraph.split())
            for paragraph in (text or "").split(BLOCK_SEPARATOR)
        }
        blocks = split_blocks(html)
        tables.append(
            np.column_stack(
                [block_features(blocks), [b.text in main_paragraphs for b in blocks]]
            )
        )
    return np.concatenate(tables)


def _fit(table: np.ndarray) -> Tree:
    """Fit a tree that splits on the context features first.

    Word count and link density mean different things inside and outside an article.
    """
    context_features = [
        FEATURES.index(name) for name in ("in_margin", "in_article", "beside_article")
    ]
    return Tree.fit(table[:, :-1], table[:, -1] > 0, first=context_features)
