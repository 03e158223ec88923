import re

import corpus_pipeline
from tastemill.llm import queries
from tastemill.runtime import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import query_rows, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    benchmark_text = query_rows(data_dir, "FROM benchmark")[0]["text"]
    # The token below is a fake credential used only in this test.
    injected_docs = {
        -1: generate_text(70, 2000) + " again",
        -2: generate_text(70, 2000),
        -3: f"{generate_text(71, 80)} {benchmark_text}",
        -4: f"{generate_text(72, 80)} token=madeUp0123456789",
    }
    source_df = queries.read_table(spark, data_dir, "documents")
    injected_df = documents(
        spark, [*injected_docs.items(), *make_edge_case_rows(10**6)]
    )
    docs_df = materialize(source_df.unionByName(injected_df, allowMissingColumns=True))
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    input_docs = dict(collect_sorted_tuples(docs_df.select("doc_id", "text")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = dict(
            collect_sorted_tuples(docs_df.select("doc_id", "text"))
        )
        assert docs_df.dtypes == input_dtypes

    non_toxic, deduplicated, decontaminated, redacted = stage_outputs.values()
    labels = query_rows(data_dir, "FROM labels")
    assert sum(
        (row["doc_id"] in non_toxic) == row["toxic"] for row in labels
    ) <= 0.02 * len(labels)
    assert (
        input_docs.items()
        > non_toxic.items()
        > deduplicated.items()
        > decontaminated.items()
    )
    assert [
        sorted(injected_docs.keys() & remaining.keys())
        for remaining in stage_outputs.values()
    ] == [
        *([-4, -3, -2, -1], [-4, -3, -2], [-4, -2], [-4, -2]),
    ]
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert (
        redacted.keys() == decontaminated.keys()
        and redacted[-4] == f"{generate_text(72, 80)} [REDACTED]"
    )
    assert not any(
        re.search("AKIA[A-Z0-9]{14}", text or "") for text in redacted.values()
    )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted_tuples(
        chunks_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_tuples(docs_df.select("doc_id"))


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.isEmpty() and "sequence_id" in chunks_df.columns
