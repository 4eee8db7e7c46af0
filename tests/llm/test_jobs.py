"""Tests for the corpus jobs and pipeline, using the sample tables and a small synthetic corpus."""

import random
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from meterhouse import cli
from meterhouse.llm import jobs, jobs_sql
from meterhouse.llm.training import held_out
from meterhouse.scratch import materialize
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, inject_task_failures

SQL_BY_JOB = {
    jobs.group_similar_embeddings: jobs_sql.SIMILAR_EMBEDDINGS,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.report_contamination: jobs_sql.CONTAMINATION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_tables, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                str(Path(medium_tables, f"{table}.parquet"))
            ).to_view(table)
        expected = connection.sql(SQL_BY_JOB[job])
        result_df = job(spark, medium_tables)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "job, label, accuracy",
    [(jobs.score_quality, "quality", 0.97), (jobs.score_toxicity, "toxic", 0.92)],
)
def test_scores_meet_holdout_accuracy_without_label_leakage(
    spark, tmp_path, medium_tables, job, label, accuracy
):
    labels_df = jobs.read_table(spark, medium_tables, "labels")
    scores_df = job(spark, medium_tables)
    holdout_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        holdout_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= accuracy
    )

    flipped_labels_df = labels_df.withColumn(
        label, F.abs(col(label) - held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = jobs.read_table(spark, medium_tables, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rows = scores_df.collect()
    assert_same_rows(job(spark, str(tmp_path)), rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )


def test_shard_manifest_lists_every_document(spark, small_tables):
    docs = (
        jobs.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    manifest = jobs.reshard_documents(spark, small_tables).collect()
    assert_same_rows([row[:3] for row in manifest], expected)
    assert {row.shard for row in manifest} == set(range(40))


def test_license_report_distinguishes_base_notices_from_others(spark, tmp_path):
    rows = [(1, "All rights reserved. CC BY-NC, or under the MIT License"), (2, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.report_licenses(spark, str(tmp_path)).drop("expression"),
        [
            (1, 11, 2, 3, 7, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 0.0),
            (2, 0, 0, None, None, "", "", 0.5),
        ],
    )


def test_jobs_run_from_cli(spark, tmp_path):
    turn_schema = "conv_id int, turn int, role string, text string"
    html = "<nav>menu</nav><p>news"
    tables = {
        "documents": make_documents_df(spark, [(1, "a"), (2, None)]),
        "chosen": create_literal_table(
            spark, [(1, 0, "assistant", "yes")], turn_schema
        ),
        "rejected": create_literal_table(
            spark, [(1, 0, "assistant", "no")], turn_schema
        ),
        "pages": create_literal_table(
            spark, [(1, None, html)], "page_id int, url string, html string"
        ),
        "labelled_pages": create_literal_table(
            spark, [(html, "news")], "html string, main_text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    for job_name, column, expected in [
        ("build_sequences", "offsets", [0, 2]),
        ("format_preference_pairs", "trainable", True),
        ("extract_pages", "text", "news"),
    ]:
        output_path = str(tmp_path / job_name)
        cli.main(
            [job_name, str(tmp_path), "--save", output_path],
            {job.__name__: job for job in jobs.JOBS},
        )
        assert spark.read.parquet(output_path).select(column).collect() == [(expected,)]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus and return its directory, the clean IDs, and the IDs each filter must drop."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, rng.randint(120, 300)) for _ in range(150)]
    benchmark_text = generate_text(rng, 25)
    bad_texts_by_stage = {
        "quality": [" $$$ ".join(generate_text(rng, 150).split()) for _ in range(30)],
        "toxicity": [
            " zork blarg ".join(generate_text(rng, 40) for _ in range(4))
            for _ in range(30)
        ],
        "near_dedup": [
            *clean_texts[:5],
            *(replace_random_words(rng, text, 1) for text in clean_texts[:10]),
        ],
        "decontamination": [
            f"{generate_text(rng, 90)} {benchmark_text} {generate_text(rng, 90)}"
            for _ in range(5)
        ],
    }
    rows, bad_ids_by_stage = list(enumerate(clean_texts)), {}
    for stage, texts in bad_texts_by_stage.items():
        bad_ids_by_stage[stage] = set(range(len(rows), len(rows) + len(texts)))
        rows += enumerate(texts, len(rows))
    labels = [
        (
            n,
            int(n not in bad_ids_by_stage["quality"]),
            int(n in bad_ids_by_stage["toxicity"]),
        )
        for n, _ in rows
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": create_literal_table(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_literal_table(
            spark, [(0, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), set(range(len(clean_texts))), bad_ids_by_stage


def test_pipeline_packs_exactly_the_clean_documents(spark, planted):
    data_dir, clean_ids, _ = planted
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == clean_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_drops_expected_documents_and_handles_edge_cases(spark, planted, name):
    (data_dir, clean_ids, bad_ids_by_stage), stage = (
        planted,
        dict(corpus_pipeline.STAGES)[name],
    )
    edge_case_df = make_documents_df(
        spark, [(doc_id, text) for doc_id in (None, -1, -1) for text in EDGE_CASE_TEXTS]
    )
    docs_df = jobs.read_table(spark, data_dir, "documents").union(edge_case_df)
    result_df = materialize(stage(spark, docs_df, data_dir))
    output_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
    assert clean_ids <= output_ids and not output_ids & bad_ids_by_stage.get(
        name, set()
    )
    assert name == "packing" or result_df.dtypes == edge_case_df.dtypes
    assert stage(spark, edge_case_df.limit(0), data_dir).collect() == []


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "packing"])
def test_task_retries_do_not_change_results(spark, planted, name):
    (data_dir, clean_ids, bad_ids_by_stage), stage = (
        planted,
        dict(corpus_pipeline.STAGES)[name],
    )
    result_df = stage(
        spark,
        inject_task_failures(jobs.read_table(spark, data_dir, "documents")),
        data_dir,
    )
    expected_ids = clean_ids.union(*bad_ids_by_stage.values()) - bad_ids_by_stage.get(
        name, set()
    )
    assert_same_rows(result_df.select("doc_id"), zip(expected_ids))
