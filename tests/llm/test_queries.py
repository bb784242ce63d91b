"""Validate the corpus queries on the sample tables against DuckDB, ground-truth labels and pure Python references."""

import re
import statistics
import zlib
from html import unescape

import duckdb
import pytest

from pitchledger.llm import queries, queries_sql
from tests.llm.corpus import spaced_words
from tests.support.ahead import run_ahead
from tests.support.tables import assert_same_rows, read_rows

SQL_EQUIVALENTS = {
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.conversation_prefixes: queries_sql.CONVERSATION_PREFIXES,
}
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.page_texts,
    queries.source_mix,
    queries.document_licenses,
    queries.language_model_scores,
    queries.quality_sample,
]


@pytest.fixture(scope="module")
def result(spark, data_dir):
    with run_ahead(
        spark, data_dir, [*SQL_EQUIVALENTS, *QUERIES_WITHOUT_SQL]
    ) as futures:
        yield lambda query: futures[query].result()


def join_with_table(rows, data_dir, table="documents", join_key="doc_id"):
    rows_by_key = {row[join_key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return [
        table_row | rows_by_key[table_row[join_key]]
        for table_row in read_rows(data_dir, table)
    ]


def held_out(rows, fold, n_folds):
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold)
        for row in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql(result, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_EQUIVALENTS[query])
        assert list(result(query)[0]) == expected.columns
        assert_same_rows(
            result(query),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.source_mix])
def test_plan_has_no_python_udf_hash_shuffle_or_sort(spark, tiny_data_dir, query):
    plan = query(spark, tiny_data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Sort|hashpartitioning", plan)


def test_language_id_is_accurate_on_held_out_documents(result, data_dir):
    rows = held_out(join_with_table(result(queries.document_languages), data_dir), 2, 4)
    assert statistics.fmean(row["lang_pred"] == row["lang"] for row in rows) > 0.98
    assert statistics.fmean(row["rejected"] for row in rows) < 0.02


def test_extracted_text_matches_visible_page_words(result, data_dir):
    for row in join_with_table(
        result(queries.page_texts), data_dir, "pages", "page_id"
    ):
        body = row["html"].partition("<body>")[2].replace("<li>", " - ")
        assert row["text"].split() == unescape(re.sub("<[^>]*>", " ", body)).split()


def test_source_mix_allocates_word_budget_by_weight(result, data_dir):
    rows = join_with_table(result(queries.source_mix), data_dir)
    assert all(row["size"] == len(spaced_words(row["text"])) for row in rows)
    weights = dict(zip(sorted({row["source"] for row in rows}), [5, 2, 1] * 9))
    for source, weight in weights.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(
            sum(row["size"] for row in rows) * weight / sum(weights.values())
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )


def test_detects_license_notices_without_false_positives(result, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    rows = join_with_table(result(queries.document_licenses), data_dir)
    assert {name for row in rows for name in row["licenses"]} == set(notices)
    for row in rows:
        assert row["licenses"] == [
            name
            for name, notice in notices.items()
            if notice in " ".join(row["text"].split())
        ]


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    dataset_dir = str(data_root / "sf0.1")
    rows = held_out(
        join_with_table(
            queries.toxicity_scores(spark, dataset_dir).toArrow().to_pylist(),
            dataset_dir,
            "labels",
        ),
        2,
        4,
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert statistics.fmean(row["predicted"] for row in rows if row["toxic"]) > 0.9
    assert (
        statistics.fmean(row["predicted"] for row in rows if not row["toxic"]) < 0.011
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    result, data_dir
):
    rows = join_with_table(result(queries.language_model_scores), data_dir)
    assert all(row["n_tokens"] == len(spaced_words(row["text"])) + 1 for row in rows)
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_known"] for row in rows if not row["held_out"])
    }
    held_out_rows = held_out(rows, 1, 5)
    assert (
        0
        > sum(row["score"] for row in held_out_rows)
        > sum(row["base_score"] for row in held_out_rows)
    )


def test_quality_sample_selects_half_of_corpus_and_few_low_quality_documents(
    result, data_dir
):
    assert (
        statistics.fmean(row["selected"] for row in result(queries.quality_sample))
        == 0.5
    )
    rows = join_with_table(result(queries.quality_sample), data_dir, "labels")
    assert statistics.fmean(row["selected"] for row in rows if not row["quality"]) < 0.1
