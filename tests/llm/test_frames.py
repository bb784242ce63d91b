import random

from pitchledger.llm import frames
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_document_rows,
    random_text,
)


def test_undersized_prefilter_has_no_false_negatives_across_id_types(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 2)
    ids_df = spark.range(0, 900, 10, 1).selectExpr("int(id) AS doc_id")
    candidate_ids = {
        doc_id
        for (doc_id,) in frames.prefilter_by_id(
            spark.range(500).toDF("doc_id"), ids_df
        ).collect()
    }
    assert set(range(0, 500, 10)) < candidate_ids < set(range(500))


def test_semi_join_is_exact_with_undersized_prefilter(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    docs_df = make_documents_df(
        spark,
        [
            *make_document_rows(["text"] * 300),
            make_document(10, "twin"),
            make_document(None, "no id"),
        ],
    )
    ids_df = spark.range(0, 900, 5, 1).selectExpr(
        "int(nullif(id - id % 10, 890)) AS doc_id"
    )
    matched_df = frames.semi_join_by_id(
        docs_df.selectExpr("text AS doubtful", "doc_id"), ids_df
    )
    assert matched_df.columns == ["doubtful", "doc_id"]
    assert sorted(matched_df.collect()) == [
        *(("text", doc_id) for doc_id in range(0, 300, 10)),
        ("twin", 10),
    ]


def test_sampling_by_label_table_matches_sampling_joined_rows(spark):
    rng = random.Random(20)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(300)]
    docs_df = make_documents_df(
        spark,
        [
            *make_document_rows([None, "", *texts, *texts[:100]]),
            make_document(None, "no id"),
            make_document(5, "twin"),
        ],
    )
    labels_df = spark.range(0, 450, 1, 1).selectExpr(
        "int(id) AS doc_id", "nullif(id % 3, 2) AS kind"
    )
    sample = frames.sample_by_label_table(docs_df, labels_df, "kind", 2048, 4096)
    assert sample == frames.sample_by_label(
        docs_df.join(labels_df, "doc_id"), "kind", 2048, 4096
    )
    assert set(sample) == {0, 1}
    for sampled_texts in sample.values():
        assert len(set(sampled_texts)) == len(sampled_texts)
        assert sum(map(len, sampled_texts[:-1])) < 2048 <= sum(map(len, sampled_texts))
