import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgercast.llm import queries
from ledgercast.llm.frames import materialize
from ledgercast.llm.tokenizing import load_tokenizer_definition
from ledgercast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_words,
)


def write_corpus(spark, data_dir, texts, benchmark_texts):
    rows = [
        (doc_id, text, "en", "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_local_dataframe(spark, rows, schema).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, list(enumerate(benchmark_texts)), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_defect(spark, tmp_path):
    rng = random.Random(0)
    clean, contaminated, with_secret, benchmark_item = (
        random_words(rng, length) for length in (200, 80, 80, 12)
    )
    # The password is a dummy test value.
    words = [
        clean,
        clean[:5],
        clean,
        replace_random_words(rng, clean, 1),
        contaminated + benchmark_item,
        [*with_secret, "password=hunter2"],
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*map(" ".join, words), None], [" ".join(benchmark_item)]
    )

    docs = queries.read_documents(spark, data_dir)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        docs, rows = output_df, sorted(output_df.collect())
        doc_ids_by_stage.append([row.doc_id for row in rows])
    assert doc_ids_by_stage == [[0, 2, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    assert rows[1].text.endswith(" password=[SECRET]") and rows[1].n_chars == len(
        rows[1].text
    )

    tokenizer = Tokenizer.from_str(
        load_tokenizer_definition(spark, queries.TOKENIZER_FILE)
    )
    packed = b"".join(
        chunk.ids for chunk in sorted(corpus_pipeline.run(spark, data_dir).collect())
    )
    assert np.frombuffer(packed, "<u4").tolist() == [
        token_id for row in rows for token_id in (*tokenizer.encode(row.text).ids, 2)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, small_tables, stage):
    docs = make_documents_df(spark, edge_case_rows())
    output_df = stage(spark, docs, small_tables)
    assert output_df.dtypes == docs.dtypes and 0 < len(output_df.collect()) <= len(
        edge_case_rows()
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
