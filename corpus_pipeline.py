"""Pipeline that turns raw documents into packed training sequences.

The quality and toxicity filters run first because they need no shuffle. They are followed by
near-duplicate removal, benchmark decontamination and sequence packing.

Each stage takes a session, the previous stage's output, and the corpus directory, which supplies
the labelled documents and the benchmark. The filtering stages preserve all input columns,
regardless of name. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm import jobs
from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.quality import QualityModel
from meterhouse.llm.text_dedup import drop_near_duplicates
from meterhouse.llm.toxicity import ToxicityModel
from meterhouse.scratch import discard, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.7. The score depends only on the row's text."""
    model = QualityModel.fit(*jobs.read_training_tables(spark, sf_dir))
    return docs.filter(model.assess("text").score >= jobs.GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.3. The score depends only on the row's text."""
    model = ToxicityModel.fit(*jobs.read_training_tables(spark, sf_dir))
    return docs.filter(model.assess("text").score < jobs.TOXIC_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with identical id and text are reduced to one. Texts with no words never match other texts.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
