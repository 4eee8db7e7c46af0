"""Score document quality with attention-based multiple-instance learning (Ilse et al., ICML 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, weighted
by a gated attention layer and pooled into a weighted mean, which is then scored. Scoring takes a
single pass over the texts and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit, octet_length, xxhash64

from meterhouse.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    get_bytes_and_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from meterhouse.llm.batches import map_text_batches
from meterhouse.llm.training import (
    Weights,
    find_keys_over_budget,
    sample_labelled_docs,
    minimize,
    sigmoid,
)
from meterhouse.llm.words import NON_WHITESPACE_MASK, Words
from meterhouse.scratch import discard

PASSAGE_BYTES = 512
WORD_BUCKETS, LONGEST_WORD = 32, 20
ENCODING_UNITS, ATTENTION_UNITS = 32, 16
BAGS_PER_BATCH = 64
# Byte classes counted per passage. Unlisted bytes are control characters.
BYTE_CLASSES = [
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in " \n\t" + string.punctuation),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
]
BYTE_TO_CLASS = np.array(
    [
        sum(n for n, group in enumerate(BYTE_CLASSES, 1) if byte in group)
        for byte in range(256)
    ]
)
NUM_FEATURES = len(BYTE_CLASSES) + 1 + LONGEST_WORD + WORD_BUCKETS + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into near-equal passages; return their features and the passage count per text.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed
    words and repetitions. An empty or null text yields a single all-zero passage.
    """
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_ids = parent_indices(counts)
    starts = (
        offsets[text_ids]
        + concat_ranges(0, counts) * sizes[text_ids] // counts[text_ids]
    )

    words = Words.of(texts, NON_WHITESPACE_MASK)
    first_words = np.searchsorted(words.starts, starts + text_ids)
    word_counts = np.diff(first_words, append=len(words.starts))
    passage_ids = parent_indices(word_counts)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[first_words[word_counts > 0]] = 0

    def compute_frequencies(
        row_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            row_ids * num_bins + bins, minlength=len(starts) * num_bins
        ).reshape(-1, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    def compute_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        keys = np.sort(passage_ids << 32 | (values >> np.uint64(32)).astype(np.int64))
        return compute_frequencies(passage_ids, np.diff(keys, prepend=-1) == 0, 2)[
            :, 1:
        ]

    columns = [
        compute_frequencies(
            parent_indices(np.diff(starts, append=len(data))),
            BYTE_TO_CLASS[data],
            len(BYTE_CLASSES) + 1,
        ),
        compute_frequencies(
            passage_ids, np.minimum(words.lengths, LONGEST_WORD) - 1, LONGEST_WORD
        ),
        compute_frequencies(
            passage_ids,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
            WORD_BUCKETS,
        ),
        compute_frequencies(passage_ids, hashes == prev_hashes, 2)[:, 1:],
        compute_duplicate_ratio(hashes),
        compute_duplicate_ratio(mix64(prev_hashes) + hashes),
    ]
    return np.sqrt(np.hstack(columns), dtype=np.float32), counts


class _AttentionPass:
    """A forward pass over bags of passages that keeps the activations for backpropagation."""

    def __init__(
        self, weights: Weights, features: np.ndarray, counts: np.ndarray
    ) -> None:
        self.weights = weights
        self.features = features
        self.bag = parent_indices(counts)
        bag_starts = lengths_to_offsets(counts)[:-1]
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.signal = np.tanh(self.encoded @ weights["signal"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        energy = (self.signal * self.gate) @ weights["attention"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[self.bag])
        self.attention = exp_energy / np.add.reduceat(exp_energy, bag_starts)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bag_starts
        )
        self.score = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the bags' mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        grad_logit = (self.score - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[self.bag]
        grad_energy = self.attention * (
            grad_pooled * (self.encoded - self.pooled[self.bag])
        ).sum(1)
        grad_gated = np.outer(grad_energy, weights["attention"])
        grad_signal = grad_gated * self.gate * (1 - self.signal**2)
        grad_gate = grad_gated * self.signal * self.gate * (1 - self.gate)
        grad_encoded = (1 - self.encoded**2) * (
            self.attention[:, None] * grad_pooled
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": self.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "signal": self.encoded.T @ grad_signal,
            "gate": self.encoded.T @ grad_gate,
            "attention": (self.signal * self.gate).T @ grad_energy,
            "output": self.pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """The learned weights of the passage encoder, the attention layer and the output layer."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 10_000,
        max_passages: int = 150_000,
        steps: int = 1000,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the ``docs`` that have a 0 or 1 label in the ``label_col`` column of ``labels``.

        The training sample is capped at ``max_documents`` whole documents and ``max_passages``
        passages in total. With no training examples, every text scores 0.5.
        """
        examples = sample_labelled_docs(docs, labels, label_col, max_documents)
        features, counts, targets = _collect_bags(examples, max_passages)
        discard(examples)
        rng = np.random.default_rng(seed)
        offsets = lengths_to_offsets(counts)

        def compute_batch_gradient(weights: Weights) -> Weights:
            bag_ids = rng.integers(len(targets), size=BAGS_PER_BATCH)
            batch_features = features[concat_ranges(offsets[bag_ids], counts[bag_ids])]
            return _AttentionPass(weights, batch_features, counts[bag_ids]).gradient(
                targets[bag_ids]
            )

        initial_weights = _init_weights(rng)
        return cls(
            minimize(
                compute_batch_gradient,
                initial_weights,
                steps if len(targets) else 0,
                rate=0.02,
                ridge=1e-4,
            )
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the ``score``, from 0 to 1, and per-passage ``attention`` weights.

        A higher score means label 1 is more likely. Null is scored as an empty string.
        """
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            features, counts = passage_features(texts)
            result = _AttentionPass(weights, features, counts)
            attention = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), result.attention
            )
            return pa.StructArray.from_arrays(
                [result.score, attention], ["score", "attention"]
            )

        return map_text_batches(
            score_batch, "score double, attention array<double>", text
        )


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": sample_normal(NUM_FEATURES, ENCODING_UNITS),
        "encoder_bias": np.zeros(ENCODING_UNITS),
        "signal": sample_normal(ENCODING_UNITS, ATTENTION_UNITS),
        "gate": sample_normal(ENCODING_UNITS, ATTENTION_UNITS),
        "attention": sample_normal(ATTENTION_UNITS),
        "output": np.zeros(ENCODING_UNITS),
        "output_bias": np.zeros(1),
    }


def _collect_bags(
    examples: DataFrame, max_passages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Featurize examples on the executors and collect those within the ``max_passages`` budget."""
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    num_passages = greatest(lit(1), ceil(octet_length("text") / PASSAGE_BYTES))
    over_budget_ids = find_keys_over_budget(
        examples.select("doc_id", num_passages).orderBy(*sort_keys).collect(),
        max_passages,
    )

    def featurize(texts: pa.Array) -> pa.Array:
        features, counts = passage_features(texts)
        return as_binary(features, counts * NUM_FEATURES)

    selected_df = examples.filter(~col("doc_id").isin(over_budget_ids))
    bags_df = selected_df.select(
        "doc_id",
        "label",
        map_text_batches(featurize, "binary", "text").alias("features"),
    )
    table = bags_df.toArrow().sort_by("doc_id")
    data, offsets = get_bytes_and_offsets(table["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, NUM_FEATURES)
    return (
        features,
        np.diff(offsets) // (features.itemsize * NUM_FEATURES),
        table["label"].to_numpy(),
    )
