"""Test each pipeline stage on synthetic cases, and the pipeline end to end."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seqforge.llm.queries import BYTE_BPE
from seqforge.llm.vocabularies import tokenizer_path
from seqforge.sources.workspace import materialize
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def tables(spark, tmp_path):
    label_rows = [(doc_id, 1) for doc_id in range(0, 60, 2)] + [(None, 1), (3, None)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int"
    ).coalesce(1)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_documents_and_preserves_columns(spark, tables):
    langs = ["en"] * 45 + ["de"] * 15
    footer = "\nAll rights reserved"
    rows = [
        (n, generate_text(120, n, lang, 40) + footer, lang)
        for n, lang in enumerate(langs)
    ]
    exact_duplicate = (100, rows[7][1], "en")
    rewrapped_duplicate = (101, generate_text(120, 8, "en", 23), "en")
    tabular_row = (102, " | ".join(generate_text(120, "table").split()), "en")
    docs_df = make_documents(
        spark,
        [
            *rows,
            exact_duplicate,
            rewrapped_duplicate,
            tabular_row,
            *make_edge_case_rows(),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_kept", "component_id", "rate", "others", "ids"
    )

    columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tables), name)
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
        assert name == "bpe" or docs_df.columns == columns
    filtered, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    assert {*range(60), 100, 101} <= set(filtered) and not {102, 1_000, 1_001} & set(
        filtered
    )
    assert 100 not in line_deduped and 101 in line_deduped
    assert [n for n in range(60) if "rights" in line_deduped[n].text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert set(line_deduped) - set(doc_deduped) == {101}
    assert set() < set(mixed) < set(doc_deduped) and set(encoded) == set(mixed)
    assert {row[name] for row in mixed.values() for name in columns[5:]} == {"extra"}
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    for doc_id in set(encoded) & set(range(60)):
        assert encoded[doc_id].ids == reference_tokenizer.encode(mixed[doc_id].text).ids
    assert all(row.lossless for row in encoded.values())


def test_pipeline_handles_empty_input(spark, tables):
    make_documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    result_df = corpus_pipeline.run(spark, tables)
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids", "lossless"],
        [],
    )
