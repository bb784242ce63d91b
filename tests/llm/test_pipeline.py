import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def test_stages_drop_expected_documents_and_mix_matches_weights(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(16)
    languages = ["north", "south"] * 45
    clean_docs = [
        make_document(i, random_text(rng, 120, lang), lang, "abc"[i % 3])
        for i, lang in enumerate(languages)
    ]
    benchmark_text = random_text(rng, 20)
    long_text = random_text(rng, 500)
    dirty_docs = [
        make_document(100, "1234 !!!"),
        make_document(101, clean_docs[0]["text"].replace(" ", " \n")),
        make_document(102, apply_random_edits(rng, clean_docs[2]["text"], 1)),
        make_document(103, f"{random_text(rng, 100)} {benchmark_text}"),
        make_document(104, f"{long_text} {benchmark_text}", source="a"),
    ]
    pq.write_table(
        pa.Table.from_pylist(clean_docs + dirty_docs, DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    def materialize_and_capture(df, name, materialize=corpus_pipeline.materialize):
        stage_outputs[name] = materialize(df, name)
        return stage_outputs[name]

    stage_outputs = {}
    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    for n_dropped, (name, _) in enumerate(corpus_pipeline.STAGES[:4], start=1):
        assert stage_outputs[name].columns == DOCUMENT_SCHEMA.names
        assert sorted(row["doc_id"] for row in stage_outputs[name].collect()) == [
            *range(90),
            *range(100 + n_dropped, 105),
        ]
    assert {
        (row["text"], row["n_chars"]) for row in mixed_rows if row["doc_id"] == 104
    } == {(f"{long_text} ", len(long_text) + 1)}
    words_per_source = Counter(
        row["source"] for row in mixed_rows for _ in row["text"].split()
    )
    total_words = 90 * 120 + 500
    assert words_per_source == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8, "c": total_words / 8},
        abs=250,
    )


def test_unlabelled_corpus_raises_unless_dictionaries_are_provided(spark):
    rng = random.Random(29)
    unlabelled_df = make_documents_df(
        spark,
        [make_document(0, random_text(rng, 50), None), make_document(1, "123", None)],
    )
    with pytest.raises(ValueError, match="no document has a lang"):
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, "")
    assert corpus_pipeline.keep_identified_languages(
        spark, unlabelled_df.filter("doc_id = 1"), ""
    ).isEmpty()
    dictionaries = {
        lang: random_text(rng, 2000, lang).encode() for lang in ("north", "east")
    }
    assert list(
        collect_by_doc_id(
            corpus_pipeline.keep_identified_languages(
                spark, unlabelled_df, "", dictionaries
            )
        )
    ) == [0]
