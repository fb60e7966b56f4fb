from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from quaybook.llm.tables import store
from quaybook.storage.scratch import get_shared_folder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_text,
    with_clashing_columns,
)


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, data_dir
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    high_quality_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars > 2000 AND text NOT RLIKE '[0-9]'"
    )
    unseen_texts = [
        " ".join(row.text.split()[::-1])
        for row in high_quality_docs.select("text").distinct().orderBy("text").take(4)
    ]
    # The spam text and the password are synthetic test data.
    injected_texts = {
        -1: "BUY!! NOW!! " * 200,
        -2: unseen_texts[0] + " and more",
        -3: unseen_texts[0],
        -4: f"{unseen_texts[1]} {benchmark_text}",
        -5: f"{unseen_texts[2]} password=made-up-1234",
        -6: unseen_texts[3],
    }
    injected_rows = [
        (doc_id, text, "en", "new", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = docs.union(spark.createDataFrame(injected_rows, DOCUMENTS_SCHEMA))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        stage_outputs.append(
            {row.doc_id: row for row in docs.filter("doc_id < 0").collect()}
        )
    assert [sorted(rows) for rows in stage_outputs] == [
        [-6, -5, -4, -3, -2],
        [-6, -5, -4, -3],
        *[[-6, -5, -3]] * 3,
    ]
    assert (
        stage_outputs[3][-5].text == f"{unseen_texts[2]} [SECRET]"
        and stage_outputs[3][-5].n_chars == len(unseen_texts[2]) + 9
    )
    assert stage_outputs[3][-6].text == unseen_texts[3]
    assert Counter(row.doc_id for row in docs.filter("doc_id < 0").collect()) == {
        -6: 3,
        -5: 3,
        -3: 3,
    }


def test_run_returns_unique_doc_epoch_pairs_and_deletes_intermediate_tables(
    spark, data_root, monkeypatch
):
    def list_scratch_tables():
        return set(Path(get_shared_folder(spark)).glob("quaybook-*"))

    def spy_on(stage):
        return lambda *args: table_counts.append(
            len(list_scratch_tables() - initial_tables)
        ) or stage(*args)

    initial_tables = list_scratch_tables()
    table_counts = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    doc_epochs = [
        (row.doc_id, row.epoch)
        for row in corpus_pipeline.run(spark, str(data_root / "sf0.001")).collect()
    ]
    assert len(doc_epochs) == len(set(doc_epochs)) > 100 and {
        epoch for _, epoch in doc_epochs
    } == {1, 2, 3}
    assert [*table_counts, len(list_scratch_tables() - initial_tables)] == [
        0,
        1,
        1,
        1,
        1,
        1,
    ]


def test_mix_preserves_duplicate_rows_empty_texts_and_existing_epoch_column(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, make_text(0, 9)), (1, make_text(0, 9)), (2, ""), (None, None)]
        ),
        "epoch",
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "").select(
        "doc_id", "own_epoch", "epoch"
    )
    assert Counter(map(tuple, mixed.collect())) == {
        (1, "mine", 1): 2,
        (2, "mine", 1): 1,
        (None, "mine", 1): 1,
    }
