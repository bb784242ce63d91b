"""Test every operator and stage on nulls, duplicates, very long text, column name collisions and empty input."""

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from corpus_pipeline import STAGES
from pitchledger.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from pitchledger.llm.decontamination import find_contamination
from pitchledger.llm.exact_dedup import mark_exact_copies
from pitchledger.llm.html_text import extract_text
from pitchledger.llm.importance import fit_log_ratios, resample
from pitchledger.llm.jaccard_join import jaccard_classes
from pitchledger.llm.language_id import identify_languages, learn_dictionaries
from pitchledger.llm.language_model import score_texts, train_language_model
from pitchledger.llm.licenses import scan_licenses
from pitchledger.llm.mixing import plan_mix, cyclic_weights
from pitchledger.llm.token_alignment import (
    BytePairAdapter,
    SentencePieceAdapter,
    align_tokens,
    score_links,
)
from pitchledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_document_rows,
    random_text,
)

INTERMEDIATE_COLUMNS = "fields findings survives digest lowest whole_row rank quota identity has_rival filter_word".split()
INTERMEDIATE_COLUMNS += [
    "document",
    "draw",
    "label",
    "place",
    "node",
    "weight",
    "a.b",
    "back`tick",
]
RESULT_COLUMNS = "Score size kept keep_id n_words spans licenses target copies rejected predicted epoch ids".split()

OPERATORS = {
    "jaccard_classes": jaccard_classes,
    "identify_languages": lambda df: identify_languages(df, learn_dictionaries(df)),
    "extract_text": lambda df: extract_text(df.withColumn("html", col("text"))),
    "plan_mix": lambda df: plan_mix(df, cyclic_weights([5, 2, 1])),
    "scan_licenses": scan_licenses,
    "score_toxicity": lambda df: score_toxicity(
        df, train_toxicity(df.withColumn("toxic", col("doc_id") % 2))
    ),
    "find_contamination": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "mark_exact_copies": mark_exact_copies,
    "score_texts": lambda df: score_texts(df, train_language_model(df)),
    "resample": lambda df: resample(
        df, fit_log_ratios(df.filter("doc_id = 3"), df), 0.5
    ),
    "encode_texts": lambda df: decode_ids(
        encode_texts(df, tokenizers()[0]), tokenizers()[0]
    ),
    "align_tokens": lambda df: score_links(align_tokens(df, *tokenizers()[1:])),
}


@cache
def tokenizers():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    adapters = BytePairAdapter(
        f"{tokenizer_dir}/byte_bpe_50k.json"
    ), SentencePieceAdapter(f"{tokenizer_dir}/piece_bpe_32k.model")
    return BytePairTokenizer(f"{tokenizer_dir}/word_bpe_49k.json"), *adapters


def with_clashing_columns(df):
    return df.withColumns(
        {
            name: create_map(lit("mine"), lit(name))
            for name in INTERMEDIATE_COLUMNS + RESULT_COLUMNS
        }
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(15)
    texts = [
        None,
        "",
        " \n",
        random_text(rng, 30),
        random_text(rng, 300_000),
        "x" * 1_500_000,
        "\0\U0001f600",
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    rows += [
        make_document(None, random_text(rng, 30, "south"), "south", None),
        make_document(9, random_text(rng, 40), None),
    ]
    return [
        *rows,
        rows[-1],
        rows[-2],
        make_document(9, random_text(rng, 20)),
        dict.fromkeys(rows[0]),
    ]


@pytest.fixture(scope="module")
def results(spark, odd_rows, tmp_path_factory):
    benchmark_dir = tmp_path_factory.mktemp("benchmark")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [odd_rows[3]["text"], None]}),
        benchmark_dir / "benchmark.parquet",
    )

    def run_transform(name, data):
        data = with_clashing_columns(make_documents_df(spark, data))
        result_df = (
            OPERATORS[name](data)
            if name in OPERATORS
            else dict(STAGES)[name](spark, data, str(benchmark_dir))
        )
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [pool.submit(run_transform, name, rows) for rows in (odd_rows, [])]
            for name in OPERATORS | dict(STAGES)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_gives_duplicates_identical_results(
    results, odd_rows, name
):
    columns, rows = results[name][0].result()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in odd_rows
    )
    assert sorted(Counter(map(repr, rows)).values()) == [1] * 9 + [2, 2]
    assert len({column.lower() for column in columns}) == len(columns)
    if name not in ("jaccard_classes", "resample"):
        assert all(
            row[column] == {"mine": column}
            for row in rows
            for column in INTERMEDIATE_COLUMNS
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", None),
        ("exact_dedup", 9),
        ("near_dedup", 8),
        ("decontamination", 12),
    ],
)
def test_filter_stage_returns_unmodified_subset_of_input(
    spark, results, odd_rows, name, kept
):
    columns, rows = results[name][0].result()
    input_df = with_clashing_columns(make_documents_df(spark, odd_rows))
    assert columns == input_df.columns
    assert Counter(map(repr, rows)) < Counter(map(repr, input_df.collect()))
    assert {4, 9} <= {row["doc_id"] for row in rows} and kept in (None, len(rows))


def test_mixing_stage_adds_only_epoch_column(spark, results, odd_rows):
    columns, rows = results["source_mixing"][0].result()
    input_df = with_clashing_columns(make_documents_df(spark, odd_rows)).drop("epoch")
    assert columns == [*input_df.columns, "epoch"]
    assert {repr(row[:-1]) for row in rows} <= {
        repr(tuple(row)) for row in input_df.collect()
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_invalid_utf8(spark, tmp_path, name):
    rng = random.Random(17)
    # Synthetic malformed UTF-8: an invalid byte and a truncated multibyte sequence.
    texts = pa.array(
        b"%b \xff \xe2\x82 Released under the MIT License."
        % random_text(rng, 20).encode()
        for _ in range(4)
    )
    table = pa.Table.from_pylist(make_document_rows([""] * 4)).set_column(
        1, "text", texts.view(pa.string())
    )
    pq.write_table(table, path := f"{tmp_path}/documents.parquet")
    assert sorted(
        row["doc_id"] for row in OPERATORS[name](spark.read.parquet(path)).collect()
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize("name", OPERATORS | dict(STAGES))
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    (columns, rows), empty_result = (future.result() for future in results[name])
    assert rows and empty_result == (columns, [])
