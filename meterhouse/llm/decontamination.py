"""Detect benchmark contamination in a corpus using a positional inverted index.

The index stores one posting per word of the corpus. Each benchmark item is searched as sliding
windows of words. The posting lists of a window's two rarest terms are shifted by the terms' offsets
and intersected, and only the few remaining candidates are checked against the other terms. Joins on
those more frequent terms therefore include document and position in the join key, avoiding skew.

Only built-in Spark functions are used; no Python runs on the executors.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from meterhouse.llm.joins import split_by_bloom_filter
from meterhouse.operators.columns import evaluate_once
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text_col: str) -> Column:
    """Tokenize a column into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(coalesce(lowercased, lit("")), SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings, each with a ``term``, its source ``row`` and its ``position`` there.

    Each row ends with a sentinel posting whose term is null and whose position is the row's word
    count. Only the sentinel carries the ``doc_id``. The index keeps the corpus's partitioning, so
    building it needs no shuffle and frequent terms cause no skew. To reuse an index, write out its
    ``postings`` and construct a new instance from them.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, for_items: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the ``text`` of each row. ``doc_id`` may be of any type, null or duplicated.

        If ``for_items`` is given, terms absent from its texts are pruned, so the index can only be
        used to search for those items.
        """
        numbered_docs = docs.select(
            "doc_id", "text", monotonically_increasing_id().alias("row")
        )
        terms = array_append(split_words("text"), lit(None).cast("string"))
        postings = numbered_docs.select(
            "doc_id", "row", posexplode(terms).alias("position", "term")
        )
        if for_items is not None:
            item_terms = for_items.select(explode(split_words("text")).alias("term"))
            sentinel_term = docs.sparkSession.range(1).select(lit(None).cast("string"))
            postings, _ = split_by_bloom_filter(
                postings, item_terms.union(sentinel_term), ["term"]
            )
        sentinel_doc_id = when(col("term").isNull(), col("doc_id")).alias("doc_id")
        return cls(
            materialize(postings.select("term", "row", "position", sentinel_doc_id))
        )

    def rows(self) -> DataFrame:
        """Return each indexed ``row`` with its ``doc_id`` and ``n_words``."""
        sentinels = self.postings.filter("term IS NULL")
        return sentinels.selectExpr("row", "doc_id", "bigint(position) AS n_words")

    def search(self, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words of an item's ``text``.

        A shorter item forms a single window, and an item with no words has none. Duplicate windows
        within an item are searched once. Each word may be up to ``slop`` positions away from its
        expected position relative to the window's rarest word.

        Each match has the ``item_id``, the window's ``item_start`` and ``length``, the matching
        ``row`` and its ``start`` position, and ``distance``, the largest displacement of any word
        (0 for an exact match).
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative")
        phrases = self._phrases(items, window)
        candidates = materialize(self._places_of_rarest_terms(phrases, slop))
        matches = materialize(self._matching_windows(phrases, candidates, slop))
        discard(phrases, candidates)
        return matches

    def _phrases(self, items: DataFrame, window: int) -> DataFrame:
        """Merge an item's overlapping windows into a phrase when their two rarest words match.

        Merged windows share index lookups. A phrase has fewer than ``2 * window`` ``words``.
        """
        distinct_items = items.select(
            "item_id", split_words("text").alias("terms")
        ).distinct()
        words = materialize(
            distinct_items.withColumn("item", monotonically_increasing_id()).select(
                "item",
                "item_id",
                least(size("terms"), lit(window)).alias("length"),
                posexplode("terms").alias("offset", "term"),
            )
        )
        term_counts = materialize(
            split_by_bloom_filter(self.postings, words, ["term"])[0]
            .groupBy("term")
            .count()
        )
        words_with_counts = lookup_join(words, term_counts, ["term"])

        # Windows containing a word that is not in the corpus fail the length check and are dropped.
        lookahead_spec = (
            Window.partitionBy("item").orderBy("offset").rangeBetween(0, window - 1)
        )
        window_words = collect_list(struct("count", "offset", "term")).over(
            lookahead_spec
        )
        complete_windows = words_with_counts.withColumn("words", window_words).filter(
            "size(words) = length"
        )
        occurrence = row_number().over(
            Window.partitionBy("item", "words.term").orderBy("offset")
        )
        distinct_windows = complete_windows.withColumn("repeat", occurrence).filter(
            "repeat = 1"
        )
        rarest_words = F.slice(sort_array("words"), 1, 2).alias("rarest")
        phrases = distinct_windows.groupBy(
            "item", "item_id", "length", rarest_words
        ).agg(
            collect_list("offset").alias("item_starts"),
            array_distinct(flatten(collect_list("words"))).alias("words"),
        )
        result = materialize(
            phrases.withColumn("phrase", monotonically_increasing_id())
        )
        discard(words, term_counts)
        return result

    def _places_of_rarest_terms(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidate positions by intersecting the posting lists of the two rarest terms.

        ``shift`` is a term's position in the row minus its offset in the item.
        """
        anchors = phrases.select(
            "phrase",
            size("rarest").alias("lists"),
            posexplode("rarest").alias("rank", "word"),
        ).select("phrase", "lists", "rank", "word.offset", "word.term")
        postings, _ = split_by_bloom_filter(
            self.postings.drop("doc_id"), anchors, ["term"]
        )
        max_displacement = col("rank") * slop
        shifted_postings = (
            lookup_join(postings, anchors, ["term"])
            .withColumn("moved", explode(sequence(-max_displacement, max_displacement)))
            .withColumn("shift", expr("position - offset - moved"))
        )
        anchor_counts = shifted_postings.groupBy("phrase", "lists", "row", "shift").agg(
            expr("bit_count(bit_or(shiftleft(1, rank)))").alias("found")
        )
        return anchor_counts.filter("found = lists").select("phrase", "row", "shift")

    def _matching_windows(
        self, phrases: DataFrame, candidates: DataFrame, slop: int
    ) -> DataFrame:
        """Look up every phrase word at each candidate position and keep fully matched windows."""
        probes = (
            lookup_join(candidates, phrases.select("phrase", "words"), ["phrase"])
            .select("phrase", "row", "shift", inline("words"))
            .withColumn("moved", explode(sequence(lit(-slop), lit(slop))))
            .withColumn("position", expr("shift + offset + moved"))
        )
        join_keys = ["row", "position", "term"]
        postings, _ = split_by_bloom_filter(
            self.postings.select(*join_keys), probes, join_keys
        )
        matched_words = (
            probes.join(postings, join_keys)
            .groupBy("phrase", "row", "shift")
            .agg(
                collect_list(struct("offset", F.abs("moved").alias("distance"))).alias(
                    "seen"
                )
            )
        )

        windows = phrases.select("phrase", "item_id", "length", "item_starts")
        candidate_windows = lookup_join(
            matched_words, windows, ["phrase"], keys_like=candidates
        )
        candidate_windows = candidate_windows.withColumn(
            "item_start", explode("item_starts")
        )
        min_distances = transform(
            expr("sequence(item_start, item_start + length - 1)"),
            lambda offset: array_min(
                F.filter("seen", lambda word: word.offset == offset).distance
            ),
        )
        matches = evaluate_once(candidate_windows, "nearest", min_distances).filter(
            forall("nearest", isnotnull)
        )
        return matches.selectExpr(
            "item_id",
            "item_start",
            "length",
            "row",
            "shift + item_start AS start",
            "array_max(nearest) AS distance",
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report the word spans in each row of ``docs`` that match a window of a benchmark item.

    The result has ``doc_id``, ``n_words``, the sorted distinct ``item_ids``, and the matched words
    as sorted, disjoint ``spans`` of ``[start, end)``. Null text has no words. Rows with a null or
    duplicate ``doc_id`` are evaluated independently. Items with a null id contribute to ``spans``
    but are omitted from ``item_ids``. Other columns are ignored.
    """
    index = PositionalIndex.build(docs, for_items=items)
    matches = index.search(items, window, slop)

    # Each window partition holds the matches of a single document.
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = matches.selectExpr("row", "start", "start + length AS end").distinct()
    merged_intervals = (
        intervals.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("row", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "words"
            )
        )
    )
    spans = merged_intervals.groupBy("row").agg(
        sort_array(collect_list("words")).alias("spans")
    )
    matched_items = matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    clamped_spans = transform(
        "spans",
        lambda span: struct(
            greatest(span.start, lit(0)).cast("bigint").alias("start"),
            least(span.end, col("n_words")).alias("end"),
        ),
    )
    joined = index.rows().join(spans.join(matched_items, "row"), "row", "left")
    report = materialize(
        joined.select(
            "doc_id",
            "n_words",
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(clamped_spans, array()).alias("spans"),
        )
    )
    discard(index.postings, matches)
    return report


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows whose ``text`` contains a window of a benchmark item, preserving all columns.

    Only potentially contaminated rows are shuffled.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id")
    index = PositionalIndex.build(docs.select(doc_key, "text"), for_items=items)
    matches = index.search(items, window)
    matched_rows = index.rows().join(matches.select("row").distinct(), "row", "semi")
    contaminated_keys = materialize(matched_rows.select("doc_id").distinct())
    discard(index.postings, matches)
    keyed_docs = docs.select(doc_key, struct("*").alias("row"))
    candidates, clean_docs = split_by_bloom_filter(
        keyed_docs, contaminated_keys, ["doc_id"]
    )
    false_positives = lookup_join(
        candidates, contaminated_keys, ["doc_id"], "anti", keys_like=keyed_docs
    )
    return clean_docs.union(false_positives).select("row.*")
