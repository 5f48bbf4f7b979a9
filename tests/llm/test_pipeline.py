"""End-to-end tests of the corpus pipeline on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.storage.scratch import ScratchDir, materialize
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(30, 500)
CLEAN_ROWS = [(n, generate_text(100, n), "ab"[n % 2]) for n in range(20)]
LOW_QUALITY_ROWS = [(20, "short", "a"), (21, "spam " * 100, "b"), (22, None, None)]
DUPLICATE_ROWS = [(23, CLEAN_ROWS[0][1], "b"), (24, f"{CLEAN_ROWS[1][1]} more", "a")]
CONTAMINATED_ROWS = [(25, f"{generate_text(80, 25)} {BENCHMARK_ITEM}", "a")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, [(0, BENCHMARK_ITEM)], item_id="int64", text="string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def collect_pipeline_outputs(spark, rows, data_dir) -> list:
    results = [
        documents(spark, rows).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.columns == results[0].columns for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    *stage_dfs, tokens_df = collect_pipeline_outputs(
        spark,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
        data_dir,
    )
    # Source "a" has weight 3 and is capped at two epochs, which leaves exactly one epoch for "b".
    mixed_rows = CLEAN_ROWS + CLEAN_ROWS[::2]
    assert [row_multiset(df, "doc_id", "text", "source") for df in stage_dfs] == [
        Counter(rows)
        for rows in (
            CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS,
            mixed_rows,
        )
    ]
    ids_in_file_order = [row.doc_id for row in tokens_df.orderBy("start").collect()]
    assert ids_in_file_order == sorted(doc_id for doc_id, *_ in mixed_rows)


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    tokens_df = collect_pipeline_outputs(spark, edge_case_rows(), data_dir)[-1]
    assert {row.doc_id for row in tokens_df.collect()} == {9006, 9007, None}


def test_run_leaves_no_corpus_copy_in_scratch_dir(
    spark, data_dir, tmp_path, monkeypatch
):
    documents(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    ).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copytree(f"{data_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "skyledger.storage.scratch.shared_folder", lambda _: str(shared_dir)
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(
        CLEAN_ROWS + CLEAN_ROWS[::2]
    )
    leftover_schemas = [
        set(pq.read_schema(file).names) for file in shared_dir.rglob("part-*.parquet")
    ]
    assert leftover_schemas and not any(
        columns & {"text", "row"} for columns in leftover_schemas
    )


def test_empty_corpus_produces_no_tokens(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_decontamination_and_mixing_run_no_python_on_executors(
    spark, data_dir, monkeypatch
):
    plans, original_hold = [], ScratchDir.hold

    def recording_hold(scratch, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_hold(scratch, df, **options)

    monkeypatch.setattr(ScratchDir, "hold", recording_hold)
    for stage in (corpus_pipeline.decontaminate, corpus_pipeline.mix_sources):
        materialize(stage(spark, documents(spark, CLEAN_ROWS), data_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
