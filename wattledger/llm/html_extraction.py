"""HTML extraction: select the main text of web pages using a tree-structured model of their elements.

The model (:mod:`wattledger.llm.tree_model`) is trained on labelled pages and is a few kilobytes in size.
Parsing and message passing both run within the scan, so extraction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wattledger.llm.batches import (
    flatten_struct,
    with_batch_udf_column,
    with_udf_fields,
)
from wattledger.llm.documents import text_string, unique_column_name
from wattledger.llm.page_tree import describe_nodes, feature_names, parse_page
from wattledger.llm.tree_model import BOILERPLATE, CONTENT, LAYOUT, Forest, fit_weights

MAX_TRAINING_PAGES = 2_000


@dataclass(frozen=True)
class ContentModel:
    """Feature names and their weights, indexed by feature, parent state and node state."""

    features: list[str]
    weights: np.ndarray


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    steps: int = 100,
    reg_param: float = 0.02,
) -> ContentModel:
    """Fit a model on up to ``max_pages`` hash-sampled rows of ``html`` and its main ``text`` (one block per line).

    Rows with a null in either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
    )
    schema = "parents array<int>, depths array<int>, features array<string>, states array<int>"
    trees = with_udf_fields(
        sample, schema, _build_labelled_tree, text_string("html"), text_string()
    ).drop("html", "text")
    trees = trees.toArrow().to_pydict()
    if not trees["states"]:
        raise ValueError("There is no labelled page to learn from.")
    feature_sets, feature_set_ids = _factorise(
        [features for page in trees["features"] for features in page]
    )
    feature_sets = [features.split(",") for features in feature_sets]
    vocabulary = sorted({name for features in feature_sets for name in features})
    forest = Forest(trees["parents"], trees["depths"])
    states = np.concatenate(trees["states"])
    return ContentModel(
        vocabulary,
        fit_weights(
            forest,
            _multi_hot_encode(feature_sets, vocabulary),
            feature_set_ids,
            states,
            steps,
            reg_param,
        ),
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and the content probability of each text block (``marginals``).

    Blocks with a marginal of at least ``min_marginal`` are joined with newlines in page order. Within a block,
    character references are decoded and whitespace, including ``<br>``, is collapsed to single spaces. A null,
    empty or textless page yields an empty string, and a truncated page yields the text that is available.
    """

    def extract_batch(htmls: list[str]) -> Iterator[tuple[str, list[float]]]:
        trees = [parse_page(html) for html in htmls]
        forest = Forest(
            [[n.parent for n in nodes] for nodes in trees],
            [[n.depth for n in nodes] for nodes in trees],
        )
        feature_sets, feature_set_ids = _factorise(
            [feature_set for nodes in trees for feature_set in describe_nodes(nodes)]
        )
        features = _multi_hot_encode(
            [feature_names(feature_set) for feature_set in feature_sets], model.features
        )
        content_probs = forest.pair_marginals(
            np.tensordot(features, model.weights, 1)[feature_set_ids]
        )[:, :, CONTENT].sum(axis=1)
        for nodes, marginals in zip(
            trees, np.split(content_probs, forest.starts[1:-1])
        ):
            blocks = [
                (node.text, marginal)
                for node, marginal in zip(nodes, marginals.tolist())
                if node.text
            ]
            main_text = "\n".join(
                text for text, marginal in blocks if marginal >= min_marginal
            )
            yield main_text, [marginal for _, marginal in blocks]

    result_col = unique_column_name(pages, "extracted")
    schema = "text string, marginals array<float>"
    return flatten_struct(
        with_batch_udf_column(
            pages, result_col, schema, extract_batch, text_string("html")
        ),
        result_col,
    )


def _build_labelled_tree(
    html: str, main_text: str
) -> tuple[list[int], list[int], list[str], list[int]]:
    """Parse a page and label its nodes. The innermost element containing all main text blocks is the article."""
    nodes = parse_page(html)
    main_blocks = set(main_text.split("\n")) - {""}
    main_block_counts = [int(node.text in main_blocks) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        main_block_counts[nodes[i].parent] += main_block_counts[i]
    article_index = max(
        i
        for i, node in enumerate(nodes)
        if main_block_counts[i] == main_block_counts[0] and not node.text
    )
    states = [
        BOILERPLATE if not count else LAYOUT if i < article_index else CONTENT
        for i, count in enumerate(main_block_counts)
    ]
    # Never label the root as boilerplate, or a single unreliable feature could exclude the entire page.
    states[0] = states[0] if main_block_counts[0] else LAYOUT
    features = [
        ",".join(feature_names(feature_set)) for feature_set in describe_nodes(nodes)
    ]
    return (
        [node.parent for node in nodes],
        [node.depth for node in nodes],
        features,
        states,
    )


def _factorise(values: list) -> tuple[list, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    value_to_index = {}
    indices = np.array(
        [value_to_index.setdefault(value, len(value_to_index)) for value in values]
    )
    return list(value_to_index), indices


def _multi_hot_encode(
    feature_lists: Sequence[Sequence[str]], vocabulary: Sequence[str]
) -> np.ndarray:
    """Encode each feature list as a multi-hot row, ignoring features that are not in ``vocabulary``."""
    column_indices = {name: index for index, name in enumerate(vocabulary)}
    matrix = np.zeros((len(feature_lists), len(vocabulary)))
    for row, features in zip(matrix, feature_lists):
        row[[column_indices[name] for name in features if name in column_indices]] = 1
    return matrix
