"""Linear toxicity classifier with a counterfactual fairness penalty.

Abusive text often mentions an identity group, so a naive classifier learns that the identity term itself is
toxic. To counter this, each labelled sentence with an identity term is paired with counterfactuals in which the
term is swapped, and the squared logit difference is added to the loss. See Garg et al., "Counterfactual Fairness
in Text Classification through Robustness" (2019).

Features are words and word prefixes, which cover inflected forms. Weights are non-negative, so benign text
cannot offset abuse elsewhere in a long document. Feature selection and counting run in Spark; only the counts
for a bounded sample are collected to the driver for training. Scoring requires no shuffle.
"""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log,
    xxhash64,
)

from wattledger.llm.batches import map_batches, with_udf_column
from wattledger.llm.documents import text_string
from wattledger.llm.fitting import minimise_with_adam
from wattledger.workspace import materialize

# Groups of identity terms that are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "mexican",
        "latino",
        "indian",
        "chinese",
        "european",
    ),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young", "female", "male"),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
    (
        "women",
        "men",
        "gays",
        "lesbians",
        "muslims",
        "jews",
        "christians",
        "immigrants",
        "refugees",
        "people",
    ),
    (
        "frauen",
        "männer",
        "schwule",
        "muslime",
        "juden",
        "christen",
        "ausländer",
        "flüchtlinge",
        "leute",
    ),
    (
        "femmes",
        "hommes",
        "homosexuels",
        "musulmans",
        "juifs",
        "chrétiens",
        "immigrés",
        "réfugiés",
        "gens",
    ),
    (
        "mujeres",
        "hombres",
        "homosexuales",
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "personas",
    ),
)

_NON_WORD_PATTERN = re.compile(r"[^\w ]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_PREFIX_LENGTHS = range(3, 9)
# Approximate maximum log-likelihood ratio reached by chance among a million uninformative features.
_CHANCE_EVIDENCE = 14.0
_SPARSE_VECTOR_TYPE = "array<struct<feature: int, value: double>>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. At most ``max_per_class`` documents per label are sampled by hash.

    The counterfactual penalty applies to the ``max_swap_patterns`` most frequent feature differences caused by swaps.
    ``sparsity`` is the L1 penalty, which is scaled up for features that may be predictive only by chance.
    """

    max_per_class: int = 5_000
    max_features: int = 2_000
    toxic_weight: float = 2.0
    sparsity: float = 0.2
    shrinkage: float = 0.05
    counterfactual_penalty: float = 1.0
    swaps_per_sentence: int = 4
    max_swap_patterns: int = 100_000
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted bias (the log-odds of a text with no features) and weights. A space in a feature marks a word boundary."""

    bias: float
    weights: dict[str, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels and null ids are ignored, an id with both labels is treated as toxic, and duplicate texts count once.
    With no training examples, every text scores just under 0.5.
    """
    examples, class_weights = _sample_examples(docs, labels, config.max_per_class)
    feature_scores = _select_features(examples, config.max_features)
    features = list(feature_scores)
    l1_penalties = config.sparsity * (
        1 + (_CHANCE_EVIDENCE / np.maximum(list(feature_scores.values()), 0.1)) ** 2
    )
    vectorise = _build_vectoriser(features)
    vectors = with_udf_column(
        examples,
        "vector",
        _SPARSE_VECTOR_TYPE,
        lambda text: sorted(vectorise(text).items()),
        "text",
    )
    vectors = (
        vectors.select("toxic", "vector", xxhash64("text", "toxic").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    targets = vectors["toxic"].to_numpy()
    sample_weights = np.multiply(class_weights, (1, config.toxic_weight))[targets]
    feature_matrix = _SparseRows(vectors["vector"], len(features))
    swaps = _compute_swap_differences(examples, vectorise, config)
    difference_matrix = _SparseRows(swaps["difference"], len(features))
    swap_weights = (
        swaps["count"].to_numpy()
        * config.counterfactual_penalty
        / config.swaps_per_sentence
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        errors = sample_weights * (
            _logistic(bias + feature_matrix.times(weights)) - targets
        )
        fairness_gradient = difference_matrix.weighted_sum(
            2 * swap_weights * difference_matrix.times(weights)
        )
        weight_gradient = (
            feature_matrix.weighted_sum(errors)
            + fairness_gradient
            + l1_penalties
            + config.shrinkage * weights
        )
        return np.r_[errors.sum(), weight_gradient]

    initial_parameters = np.r_[-0.01, np.zeros(len(features))]
    lower_bounds = np.r_[-10, np.zeros(len(features))]
    bias, *weights = minimise_with_adam(
        compute_gradient,
        initial_parameters,
        steps=400,
        step_size=0.1,
        lowest=lower_bounds,
    ).tolist()
    return ToxicityModel(
        bias, {feature: weight for feature, weight in zip(features, weights) if weight}
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1. Null and empty texts are scored from the bias alone."""
    vectorise = _build_vectoriser(list(model.weights))
    weights = list(model.weights.values())

    def score_text(text: str) -> float:
        return _logistic(
            model.bias
            + sum(
                weights[feature] * value for feature, value in vectorise(text).items()
            )
        )

    return with_udf_column(docs, "score", "double", score_text, text_string())


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]], n_swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``n_swaps`` lowercased (original, counterfactual) pairs for each sentence containing identity terms."""

    def swap_term(word: str, rng: random.Random) -> str:
        return (
            rng.choice([other for other in group_by_term[word] if other != word])
            if word in group_by_term
            else word
        )

    group_by_term = {term: group for group in identity_terms for term in group}
    for sentence in _SENTENCE_PATTERN.findall(text):
        words = _normalise(sentence).split()
        if not group_by_term.keys().isdisjoint(words):
            rng = random.Random(sentence)
            for _ in range(n_swaps):
                yield " ".join(words), " ".join(swap_term(word, rng) for word in words)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, list[float]]:
    """Return sampled ``text`` and ``toxic`` rows, and the class weights that correct for the sampling rates."""
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.max("toxic").cast("int").alias("toxic")
        ),
        "toxic-labels",
    )
    class_sizes = valid_labels_df.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    non_toxic_df, toxic_df = (
        valid_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", text_string().alias("text")).join(
        broadcast(non_toxic_df.union(toxic_df)), "doc_id"
    )
    sampling_weights = [max(size / max_per_class, 1) for size in class_sizes]
    class_weights = [weight / min(sampling_weights) for weight in sampling_weights]
    return (
        materialize(examples.select("text", "toxic").distinct(), "toxic-examples"),
        class_weights,
    )


def _select_features(examples: DataFrame, max_features: int) -> dict[str, float]:
    """Return the features most over-represented in toxic examples, mapped to their log-likelihood ratios."""

    def count_document_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = {f" {word} " for word in _normalise(text).split()}
            features = words.union(
                word[: length + 1] for word in words for length in _PREFIX_LENGTHS
            )
            doc_freq.update(features)
            toxic_doc_freq.update(features if is_toxic else ())
        if doc_freq:
            toxic_counts = [toxic_doc_freq[feature] for feature in doc_freq]
            yield pa.record_batch(
                {
                    "feature": list(doc_freq),
                    "holders": list(doc_freq.values()),
                    "toxic": toxic_counts,
                }
            )

    [base_rate] = examples.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (count(*) + 2)"
    ).first()
    counts_df = map_batches(
        examples,
        "feature string, holders bigint, toxic bigint",
        count_document_frequencies,
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = col("holders"), col("toxic")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / n_docs / expected_rate), lit(0.0))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_docs - n_toxic, 1 - base_rate),
        )
    )
    candidates_df = totals_df.filter(
        (n_toxic >= 2) & (n_toxic > n_docs * base_rate)
    ).select("feature", log_likelihood_ratio.alias("evidence"))
    return dict(
        candidates_df.orderBy(desc("evidence"), "feature").limit(max_features).collect()
    )


def _compute_swap_differences(
    examples: DataFrame,
    vectorise: Callable[[str], dict[int, float]],
    config: ToxicityTrainingConfig,
) -> pa.Table:
    """Return the most frequent feature ``difference`` vectors caused by identity swaps, each with its ``count``."""

    def compute_differences(text: str) -> list[list[tuple[int, float]]]:
        differences = []
        for sentence, counterfactual in generate_counterfactuals(
            text, config.identity_terms, config.swaps_per_sentence
        ):
            difference = Counter(vectorise(sentence))
            difference.subtract(vectorise(counterfactual))
            differences.append(
                sorted(
                    (feature, value) for feature, value in difference.items() if value
                )
            )
        return differences

    swaps_df = with_udf_column(
        examples,
        "differences",
        f"array<{_SPARSE_VECTOR_TYPE}>",
        compute_differences,
        "text",
    )
    counts_df = (
        swaps_df.select(explode("differences").alias("difference"))
        .groupBy("difference")
        .count()
    )
    return (
        counts_df.orderBy(desc("count"), "difference")
        .limit(config.max_swap_patterns)
        .toArrow()
    )


def _normalise(text: str) -> str:
    return f" {_NON_WORD_PATTERN.sub(' ', text.lower())} "


def _build_vectoriser(features: Sequence[str]) -> Callable[[str], dict[int, float]]:
    """Build a function that matches all features in one pass over a text and returns their log-scaled counts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, feature in enumerate(features):
        automaton.add_word(feature, index)
    automaton.make_automaton()

    def vectorise(text: str) -> dict[int, float]:
        counts = (
            Counter(index for _, index in automaton.iter(_normalise(text)))
            if len(automaton)
            else {}
        )
        return {index: math.log2(1 + count) for index, count in counts.items()}

    return vectorise


def _logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(log_odds / 2)) / 2


class _SparseRows:
    """Sparse matrix in coordinate (COO) format, built from a list of (feature, value) pairs per row."""

    def __init__(self, rows: pa.ChunkedArray, width: int) -> None:
        rows = rows.combine_chunks()
        self._shape = len(rows), width
        self._rows = rows.value_parent_indices().to_numpy()
        self._columns, self._values = (
            field.to_numpy() for field in rows.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self._columns, self._values * row_weights[self._rows], self._shape[1]
        )
