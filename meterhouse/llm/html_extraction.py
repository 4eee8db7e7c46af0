"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node has one of three states: ``FURNITURE`` (boilerplate), ``CONTENT`` or ``FRAME`` (a wrapper
around the article). Parent-child potentials propagate evidence through the tree, so a paragraph
inside a comment thread is dropped while a two-word line inside the article is kept. Extraction is
a single pass over the pages and requires no shuffle.
"""

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from meterhouse.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    get_bytes_and_offsets,
    parent_indices,
)
from meterhouse.llm.batches import map_text_batches
from meterhouse.llm.page_features import NUM_FEATURES, PageBatch
from meterhouse.llm.training import find_keys_over_budget
from meterhouse.llm.tree_model import Forest, TreeField
from meterhouse.scratch import discard, materialize

STATES = FURNITURE, CONTENT, FRAME = range(3)
BLOCK_SEPARATOR = "\n\n"
PAGES_PER_BATCH = 32


@dataclass(frozen=True)
class ContentModel:
    """Learned potentials that separate a page's main content from its boilerplate."""

    field: TreeField

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_pages: int = 1000,
        max_nodes: int = 500_000,
        steps: int = 900,
    ) -> "ContentModel":
        """Train on pages with ``html`` and a ``main_text`` label in the extractor's block format.

        Samples up to ``max_pages`` distinct pages by hash, then limits the sample to ``max_nodes``
        nodes in total. Rows with a null in either column are dropped. A model trained on no pages
        keeps all visible text.
        """
        distinct_df = labelled_df.select("html", "main_text").dropna().distinct()
        keyed_df = distinct_df.withColumn("key", xxhash64("html", "main_text"))
        examples = _collect_examples(
            keyed_df.orderBy("key").limit(max_pages), max_nodes
        )
        starts = range(0, len(examples), PAGES_PER_BATCH)
        batches = [
            _unpack_examples(examples[start : start + PAGES_PER_BATCH])
            for start in starts
        ]
        return cls(TreeField.fit(batches, NUM_FEATURES, len(STATES), steps))

    def main_text(self, html: Column | str) -> Column:
        """Return the text blocks that are at least as likely to be content as boilerplate.

        Blocks are joined by blank lines in document order. Null input and pages with no such block
        yield an empty string.
        """
        field = self.field

        def extract(htmls: pa.Array) -> pa.Array:
            pages = PageBatch(htmls.to_pylist())
            marginals = field.marginals(pages.forest, pages.features())
            is_content = (pages.chars > 0) & (
                marginals[:, CONTENT] >= marginals[:, FURNITURE]
            )
            blocks = [[] for _ in range(len(htmls))]
            for node, page in zip(
                np.flatnonzero(is_content).tolist(), pages.page[is_content].tolist()
            ):
                blocks[page].append(pages.nodes[node].text)
            return pa.array(map(BLOCK_SEPARATOR.join, blocks), pa.string())

        return map_text_batches(extract, "string", html)


def _label_nodes(page: PageBatch, main_text: str) -> np.ndarray:
    """Label the nodes of one page by aligning its text blocks with those of ``main_text``.

    The root and all ancestors of the smallest element containing all main text are ``FRAME``.
    """
    text_nodes = np.flatnonzero(page.chars)
    page_blocks = [page.nodes[node].text for node in text_nodes]
    main_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    is_main = np.zeros(len(page.nodes), np.int64)
    for start, _, size in SequenceMatcher(
        None, page_blocks, main_blocks, False
    ).get_matching_blocks():
        is_main[text_nodes[start : start + size]] = 1

    subtree_counts = page.forest.gather(is_main)
    states = np.where(subtree_counts > 0, CONTENT, FURNITURE)
    contains_all_main = (
        (subtree_counts == subtree_counts[0])
        & (subtree_counts > is_main)
        & (page.forest.parent >= 0)
    )
    states[[0, *page.forest.parent[contains_all_main]]] = FRAME
    return states


def _collect_examples(sample_df: DataFrame, max_nodes: int) -> pa.Array:
    """Parse the sample on the executors and collect the pages that fit within ``max_nodes``.

    Each page is encoded as a matrix with one row per node: parent, depth, state and features.
    """

    def encode(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        matrices = []
        for html, main_text in zip(htmls.to_pylist(), main_texts.to_pylist()):
            page = PageBatch([html])
            node_columns = (
                page.forest.parent,
                page.forest.depth,
                _label_nodes(page, main_text),
            )
            matrices.append(
                np.column_stack((*node_columns, page.features())).astype(np.float32)
            )
        return as_binary(
            np.concatenate(matrices), np.array([matrix.size for matrix in matrices])
        )

    nodes = arrow_udf(encode, "binary")(col("html").cast("binary"), "main_text")
    encoded_df = materialize(
        sample_df.repartition("key").select("key", nodes.alias("nodes"))
    )
    node_counts = (
        encoded_df.select("key", length("nodes") / (4 * (3 + NUM_FEATURES)))
        .orderBy("key")
        .collect()
    )
    within_budget = encoded_df.filter(
        ~col("key").isin(find_keys_over_budget(node_counts, max_nodes))
    ).toArrow()
    discard(encoded_df)
    return within_budget.sort_by("key")["nodes"].combine_chunks()


def _unpack_examples(examples: pa.Array) -> tuple[Forest, np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(examples)
    matrix = data.view(np.float32).reshape(-1, 3 + NUM_FEATURES)
    node_counts = np.diff(offsets) // matrix[0].nbytes
    parent, depth, states = matrix[:, :3].astype(np.int64).T
    forest = Forest(
        np.where(
            depth > 0,
            parent + lengths_to_offsets(node_counts)[parent_indices(node_counts)],
            -1,
        ),
        depth,
    )
    return forest, matrix[:, 3:], states
