"""Extract the main content of web pages using a DOM tree model trained on labelled pages.

The model (``tree_model``) classifies all nodes of a page jointly. For example, a two-word paragraph is kept
because its parent is the article, while a long user comment is dropped because its parent is not.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from placefill.errors import InputError
from placefill.llm import numerics, page_features, page_tree, rows, tree_model

SAMPLE_PAGES = 1000


@dataclass(frozen=True)
class Extractor:
    """A main content extractor with trained weights for the parent-child potentials."""

    weights: np.ndarray

    def blocks(self, html_docs: Sequence[str | None]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in document order, with their marginal probability of being content.

        A page with any prose is assumed to contain an article, so its marginals are rescaled to a maximum of 1.
        """
        pages = page_features.PageBatch([page_tree.parse(html) for html in html_docs])
        content_probs = tree_model.compute_marginals(
            pages.forest, pages.features(), self.weights
        )[:, tree_model.CONTENT].sum(axis=0)
        content_probs *= [bool(text) for text in pages.texts]
        max_probs = pages.forest.per_tree(np.maximum, content_probs)
        np.divide(
            content_probs,
            max_probs,
            out=content_probs,
            where=pages.has_prose() & (max_probs > 0),
        )
        blocks_by_page = [[] for _ in html_docs]
        for page, text, prob in zip(
            pages.forest.tree.tolist(), pages.texts, content_probs.tolist()
        ):
            if text:
                blocks_by_page[page].append((text, prob))
        return blocks_by_page

    def texts(self, html_docs: Sequence[str | None]) -> list[str]:
        """Return each page's blocks with a content probability of at least 0.5, joined by newlines."""
        return [
            "\n".join(text for text, prob in blocks if prob >= 0.5)
            for blocks in self.blocks(html_docs)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the content blocks of each page's full ``html``, one per line.

        HTML entities are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Pages that are
        null, empty or without content get ''. Pages are classified independently, regardless of size, depth or
        duplicates. An existing ``text`` column is overwritten and others are preserved. Empty input gives empty output.
        """

        def extract_batch(html_docs: pa.Array) -> pa.Array:
            texts = [
                text
                for chunk in numerics.iter_text_chunks(html_docs)
                for text in self.texts(chunk.to_pylist())
            ]
            return pa.array(texts, pa.string())

        return pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))


def train(
    labelled: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = rows.SAMPLE_BYTES,
) -> Extractor:
    """Fit an extractor on at most ``sample_pages`` rows of ``html, main_text``, capped at ``sample_bytes`` of HTML.

    ``main_text`` has one block per line; an empty value is a negative example, a page without an article. Rows
    with a null in either column are ignored, and ``InputError`` is raised if no rows remain.
    """
    sample = rows.bounded_sample(
        labelled.select("html", "main_text").dropna(), sample_pages, "html"
    )
    sample = sorted(rows.limit_by_bytes(sample, "html", sample_bytes).collect())
    if not sample:
        raise InputError("There are no labelled pages to train on")
    return fit(sample)


def fit(labelled: Sequence[tuple[str, str]]) -> Extractor:
    """Fit an extractor on ``(html, main_text)`` pairs in memory."""
    trees = [page_tree.parse(html) for html, _ in labelled]
    pages = page_features.PageBatch(trees)
    is_content = np.concatenate(
        [_label_content_leaves(tree, text) for tree, (_, text) in zip(trees, labelled)]
    )
    return Extractor(
        tree_model.fit(
            pages.forest,
            pages.features(),
            tree_model.derive_node_states(pages.forest, is_content),
        )
    )


def _label_content_leaves(tree: page_tree.PageTree, main_text: str) -> np.ndarray:
    """Return a boolean mask of the text nodes that match a line of ``main_text``.

    If more nodes match a line than it has occurrences, those closest to the median candidate are preferred.
    """
    line_counts = Counter(
        " ".join(line.split()) for line in main_text.split("\n") if line.strip()
    )
    candidates = [
        index for index, node in enumerate(tree.nodes) if node.text in line_counts
    ]
    is_content = np.zeros(len(tree.nodes), bool)
    for index in sorted(
        candidates, key=lambda index: abs(index - candidates[len(candidates) // 2])
    ):
        is_content[index] = line_counts[tree.nodes[index].text] > 0
        line_counts[tree.nodes[index].text] -= 1
    return is_content
