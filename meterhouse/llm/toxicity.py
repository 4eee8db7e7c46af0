"""Detect toxic passages as maximal scoring segments of token log-odds.

1. Words and word prefixes are assigned toxic-versus-clean log-odds, each with a Dirichlet prior
   centred on the next shorter prefix. An unseen inflection therefore backs off to its stem's score.
2. One linear scan finds all maximal scoring segments of a text (Ruzzo and Tompa, ISMB 1999).
3. In clean text the top segment score follows an extreme-value distribution (Karlin and Altschul,
   PNAS 1990), which gives the significance of each segment for a text of that length.
4. Evidence from the significant segments is summed and calibrated to a probability.

Scoring takes a single pass over the texts and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, log, median

from meterhouse.llm.arrays import lengths_to_offsets, parent_indices, mix64, iter_slices
from meterhouse.llm.batches import map_batches, map_text_batches
from meterhouse.llm.training import sample_labelled_docs, minimize, sigmoid
from meterhouse.llm.words import ALPHANUMERIC_MASK, LOW_BYTE_MASKS, Words
from meterhouse.scratch import discard, materialize

# A word's terms are its proper prefixes of these byte lengths, followed by the whole word.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
# Weight of the prior, in pseudo-counts.
PRIOR_STRENGTH = 2.0
# Cap on one document's contribution to a term's count, however long or repetitive the document is.
MAX_OCCURRENCES_PER_DOCUMENT = 5
# Terms with lower log-odds reflect topic or language more than toxicity, so they are pooled.
MIN_LOG_ODDS = 2.5
# A passage is significant if its p-value against clean text of the same length is at most this.
SIGNIFICANCE_LEVEL = 0.05
NUM_DUPLICATE_PROBES = 9
PASSAGES_SCHEMA = "array<struct<first_word bigint, last_word bigint, log_odds double, p_value double>>"


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return each maximal scoring segment as the indices of its first and last positive score.

    ``sums_before`` and ``sums_after`` are the cumulative sums on either side of each positive score.
    """
    # Each entry points to the nearest earlier segment with a lower starting sum, for linear time.
    segments: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, prev_idx = last, len(segments) - 1
        while True:
            while (
                prev_idx >= 0
                and sums_before[segments[prev_idx][0]] >= sums_before[first]
            ):
                prev_idx = segments[prev_idx][2]
            if prev_idx < 0 or sums_after[segments[prev_idx][1]] >= end_sum:
                break
            first, _, earlier_idx = segments[prev_idx]
            del segments[prev_idx:]
            prev_idx = earlier_idx
        segments.append((first, last, prev_idx))
    return [(first, last) for first, last, _ in segments]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for the sorted term hashes in ``terms``, with a background value for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float = 0.0

    def scores(self, words: Words) -> np.ndarray:
        """Score each word by its most specific term in the lexicon."""
        scores = np.zeros(len(words.starts))
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.terms & 0xFFFF] = True
        for word_idx, term_hashes in _iter_term_hashes(words):
            candidates = np.flatnonzero(prefilter[term_hashes & 0xFFFF])
            term_idx = np.searchsorted(self.terms, term_hashes[candidates]).clip(
                max=len(self.terms) - 1
            )
            is_match = self.terms[term_idx] == term_hashes[candidates]
            scores[word_idx[candidates[is_match]]] = self.log_odds[term_idx[is_match]]
        return np.where(scores >= MIN_LOG_ODDS, scores, self.background)

    def segments(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the text index, first word, last word and total log-odds of each maximal segment."""
        scores, segments = self.scores(words), []
        for text_idx in np.unique(parent_indices(words.counts)[scores > 0]):
            text_scores = scores[words.edges[text_idx] : words.edges[text_idx + 1]]
            toxic_idx = np.flatnonzero(text_scores > 0)
            prefix_sums = np.concatenate(([0], np.cumsum(text_scores)))
            sums_before = prefix_sums[toxic_idx].tolist()
            sums_after = prefix_sums[toxic_idx + 1].tolist()
            for first, last in find_maximal_segments(sums_before, sums_after):
                segments.append(
                    (
                        text_idx,
                        toxic_idx[first],
                        toxic_idx[last],
                        sums_after[last] - sums_before[first],
                    )
                )
        columns = np.array(segments).reshape(-1, 4).T
        return *columns[:3].astype(np.int64), columns[3]


@dataclass(frozen=True)
class GumbelLaw:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments per word scoring at least ``s``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, segment_scores: np.ndarray, num_words: float) -> "GumbelLaw":
        """Fit the distribution to clean-text segments, smoothed with one pseudo-segment of score 1."""
        return cls(
            (len(segment_scores) + 1) / (num_words + 1),
            (len(segment_scores) + 1) / (segment_scores.sum() + 1),
        )

    def surprise(
        self, segment_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the negative log E-value (expected number of chance segments scoring this high)."""
        return self.decay * segment_scores - np.log(self.rate * word_counts)

    def p_values(
        self, segment_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the probability that clean text of this length has a segment scoring this high."""
        return -np.expm1(-np.exp(-self.surprise(segment_scores, word_counts)))

    def evidence(
        self, text_idx: np.ndarray, segment_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Build per-text features from an intercept, significant segments' surprise and the top score."""
        is_significant = (
            self.p_values(segment_scores, word_counts[text_idx]) <= SIGNIFICANCE_LEVEL
        )
        total_surprise = np.bincount(
            text_idx,
            is_significant * self.surprise(segment_scores, word_counts[text_idx]),
            len(word_counts),
        )
        max_scores = np.zeros(len(word_counts))
        np.maximum.at(max_scores, text_idx, segment_scores)
        return np.column_stack(
            (
                np.ones(len(word_counts)),
                np.sqrt(total_surprise),
                np.sqrt(max_scores),
                max_scores > 0,
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the null distribution of segment scores, and the calibration weights."""

    lexicon: Lexicon
    law: GumbelLaw
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        max_documents: int = 10_000,
        max_terms: int = 1_000_000,
    ) -> "ToxicityModel":
        """Train on the ``docs`` labelled 0 or 1 in ``column`` of ``labels``.

        Samples at most ``max_documents`` whole documents. Terms are counted on the executors, and
        the ``max_terms`` most frequent are tested for significance. If there are no toxic examples,
        every text scores near 0.
        """
        examples = sample_labelled_docs(docs, labels, column, max_documents)
        weighted = _downweight_near_duplicates(examples)
        lexicon = _with_background_log_odds(
            _select_significant_terms(_count_terms(weighted, max_terms)), weighted
        )
        model = cls(lexicon, *_calibrate(lexicon, weighted))
        discard(examples, weighted)
        return model

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with a ``score`` from 0 to 1 and all significant toxic ``passages``.

        Words are alphanumeric runs, indexed from 0. Null is scored as empty text, which has no
        passages, like any other text without a toxic term.
        """
        lexicon = self.lexicon
        null_model = self.law
        calibration = self.calibration

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, ALPHANUMERIC_MASK)
            text_idx, first_word, last_word, segment_scores = lexicon.segments(words)
            score = sigmoid(
                null_model.evidence(text_idx, segment_scores, words.counts)
                @ calibration
            )
            p_values = null_model.p_values(segment_scores, words.counts[text_idx])
            is_significant = p_values <= SIGNIFICANCE_LEVEL
            fields = [
                field[is_significant]
                for field in (first_word, last_word, segment_scores, p_values)
            ]
            passages = pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(text_idx[is_significant], minlength=len(texts))
                ),
                pa.StructArray.from_arrays(
                    fields, ["first_word", "last_word", "log_odds", "p_value"]
                ),
            )
            return pa.StructArray.from_arrays([score, passages], ["score", "passages"])

        return map_text_batches(
            score_batch, f"score double, passages {PASSAGES_SCHEMA}", text
        )


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes per level, from the shortest prefix to the whole word."""
    leading_bytes = words.heads()
    for prefix_length in PREFIX_LENGTHS:
        word_idx = np.flatnonzero(words.lengths > prefix_length)
        yield word_idx, mix64(
            leading_bytes[word_idx] & LOW_BYTE_MASKS[prefix_length]
        ).view(np.int64)
    yield np.arange(len(leading_bytes)), words.hashes().view(np.int64)


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column so that a group of near-duplicates counts as one example.

    Otherwise every word in a heavily duplicated toxic text would look toxic. A text's duplicate count
    is estimated as the median number of texts sharing each of a few hash-sampled word trigrams.
    """

    def compute_probes(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_MASK)
        hashes = words.hashes()
        text_idx = parent_indices(words.counts)
        within_text = text_idx[:-2] == text_idx[2:]
        trigrams = (mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[within_text]
        max_hashes = np.zeros((NUM_DUPLICATE_PROBES, len(texts)), np.uint64)
        for row in max_hashes:
            trigrams = mix64(trigrams)
            np.maximum.at(row, text_idx[2:][within_text], trigrams)
        values = pa.array(
            max_hashes.T.ravel().view(np.int64), mask=max_hashes.T.ravel() == 0
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * NUM_DUPLICATE_PROBES, values
        )

    probe_arrays = examples.select(
        "doc_id",
        map_text_batches(compute_probes, "array<bigint>", "text").alias("probes"),
    )
    probes = materialize(
        probe_arrays.select("doc_id", explode("probes").alias("probe"))
    )
    # Both tables are safe to broadcast: they have a few rows per example, and the sample is bounded.
    probe_counts = probes.join(broadcast(probes.groupBy("probe").count()), "probe")
    weights = probe_counts.groupBy("doc_id").agg((1 / median("count")).alias("weight"))
    joined = examples.join(broadcast(weights), "doc_id", "left")
    weighted = materialize(joined.fillna({"weight": 1.0}))
    discard(probes)
    return weighted


def _count_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Count each term's ``toxic`` and ``total`` occurrences, with its ``level`` and ``parent``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"]):
                yield from _iter_term_occurrences(batch.slice(row_offset, len(texts)))
                row_offset += len(texts)

    schema = "level bigint, term bigint, parent bigint, toxic double, total double"
    counts = (
        map_batches(examples, count_partition, schema)
        .groupBy("level", "term", "parent")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "total")))
    )
    repeated_terms = counts.filter("total >= 2")
    return (
        repeated_terms.orderBy(desc("total"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


def _iter_term_occurrences(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words.of(examples["text"], ALPHANUMERIC_MASK)
    labels = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    text_idx = parent_indices(words.counts)
    salt = mix64(text_idx.view(np.uint64)).view(np.int64)
    is_first_occurrence = np.zeros(len(text_idx), bool)
    is_first_occurrence[
        np.unique(words.hashes().view(np.int64) ^ salt, return_index=True)[1]
    ] = True

    parents = np.zeros(len(text_idx), np.int64)
    for level, (word_idx, term_hashes) in enumerate(_iter_term_hashes(words)):
        term_hashes = term_hashes[is_first_occurrence[word_idx]]
        word_idx = word_idx[is_first_occurrence[word_idx]]
        _, doc_term_idx, form_counts = np.unique(
            term_hashes ^ salt[word_idx], return_index=True, return_counts=True
        )
        weighted_counts = (
            np.minimum(form_counts, MAX_OCCURRENCES_PER_DOCUMENT)
            * weights[text_idx[word_idx[doc_term_idx]]]
        )
        terms, first_idx, term_idx = np.unique(
            term_hashes[doc_term_idx], return_index=True, return_inverse=True
        )
        if len(terms):
            yield pa.record_batch(
                {
                    "level": np.full(len(terms), level),
                    "term": terms,
                    "parent": parents[word_idx[doc_term_idx[first_idx]]],
                    "toxic": np.bincount(
                        term_idx,
                        weighted_counts * labels[text_idx[word_idx[doc_term_idx]]],
                    ),
                    "total": np.bincount(term_idx, weighted_counts),
                }
            )
        parents[word_idx] = term_hashes


def _select_significant_terms(counts: pa.Table) -> Lexicon:
    """Build a lexicon of the terms whose toxic rate differs significantly from their parent's."""
    levels, terms, parents, toxic, total = (
        column.to_numpy() for column in counts.columns
    )
    base_rate = (toxic.sum() + 0.5) / (total.sum() + 1)
    parent_idx = np.searchsorted(terms, parents).clip(max=len(terms) - 1)
    toxic_rates = np.full(len(terms), base_rate)
    is_selected = np.zeros(len(terms), bool)

    def log_odds(rates: np.ndarray) -> np.ndarray:
        return np.log(rates / (1 - rates) * (1 - base_rate) / base_rate)

    for idx in (np.flatnonzero(levels == level) for level in np.unique(levels)):
        prior = np.where(
            terms[parent_idx[idx]] == parents[idx],
            toxic_rates[parent_idx[idx]],
            base_rate,
        )
        posterior = (toxic[idx] + PRIOR_STRENGTH * prior) / (
            total[idx] + PRIOR_STRENGTH
        )
        log_likelihood_ratio = toxic[idx] * np.log(posterior / prior)
        log_likelihood_ratio += (total - toxic)[idx] * np.log(
            (1 - posterior) / (1 - prior)
        )
        # Correct for multiple comparisons: the more terms are tested, the more pass by chance.
        has_toxic_parent = log_odds(prior) >= MIN_LOG_ODDS
        num_tests = np.where(
            has_toxic_parent, has_toxic_parent.sum() + 10, len(terms) + 10
        )
        is_relevant = has_toxic_parent | (log_odds(posterior) >= MIN_LOG_ODDS)
        is_selected[idx] = is_relevant & (2 * log_likelihood_ratio > np.log(num_tests))
        toxic_rates[idx] = np.where(is_selected[idx], posterior, prior)
    return Lexicon(terms[is_selected], log_odds(toxic_rates[is_selected]))


def _with_background_log_odds(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Estimate the log-odds of pooled words, which act as a gap penalty between toxic terms."""

    def count_words(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_MASK)
        toxic_counts = np.bincount(
            parent_indices(words.counts)[lexicon.scores(words) > 0],
            minlength=len(texts),
        )
        return pa.StructArray.from_arrays(
            [words.counts - toxic_counts, words.counts], ["pooled", "words"]
        )

    counts_col = map_text_batches(count_words, "pooled bigint, words bigint", "text")
    log_pooled_rate = log((F.sum("tally.pooled") + 1) / (F.sum("tally.words") + 1))
    by_label = (
        examples.select("label", counts_col.alias("tally"))
        .groupBy("label")
        .agg(log_pooled_rate)
    )
    log_rates = dict(by_label.collect())
    # The expected score must be negative for segments to terminate.
    background = min(log_rates.get(1, 0) - log_rates.get(0, 0), -1e-3)
    return Lexicon(lexicon.terms, lexicon.log_odds, background)


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> tuple[GumbelLaw, np.ndarray]:
    """Fit the null distribution on clean examples, then a logistic regression on all examples."""

    def score_segments(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_MASK)
        text_idx, _, _, segment_scores = lexicon.segments(words)
        score_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            segment_scores,
        )
        return pa.StructArray.from_arrays(
            [words.counts, score_lists], ["words", "heights"]
        )

    segments_col = map_text_batches(
        score_segments, "words bigint, heights array<double>", "text"
    ).alias("scan")
    scored = examples.select("doc_id", "label", segments_col).select(
        "doc_id", "label", "scan.*"
    )
    table = scored.toArrow().sort_by("doc_id")
    labels, word_counts = table["label"].to_numpy(), table["words"].to_numpy()
    score_lists = table["heights"].combine_chunks()
    text_idx = score_lists.value_parent_indices().to_numpy()
    segment_scores = score_lists.flatten().to_numpy()

    null_model = GumbelLaw.fit(
        segment_scores[labels[text_idx] == 0], word_counts[labels == 0].sum()
    )
    # Append an empty text as a clean example so the fit is defined even when there are no others.
    features, labels = null_model.evidence(
        text_idx, segment_scores, np.append(word_counts, 0)
    ), np.append(labels, 0)

    def gradient(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {"curve": features.T @ (sigmoid(features @ weights["curve"]) - labels)}

    initial_weights = {"curve": np.zeros(features.shape[1])}
    return (
        null_model,
        minimize(gradient, initial_weights, steps=2000, rate=0.2, ridge=0.1)["curve"],
    )
