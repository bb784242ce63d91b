import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pitchledger.llm.frames import uniform_draw
from pitchledger.llm.importance import (
    MAX_BUCKETS,
    sample_documents,
    fit_log_ratios,
    resample,
)
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_document_rows,
    random_text,
    spaced_words,
)
from tests.support.tables import assert_same_rows


def ngrams(text):
    return [*spaced_words(text), *pairwise(spaced_words(text))]


def test_weights_match_exact_count_ratios_without_hash_collisions(spark):
    texts = ["a b a", "A c", "d d d d", "b a", "", None]
    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in ngrams(text))
        for subset in (texts, texts[:2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + MAX_BUCKETS)
        return math.log(
            (target_counts[ngram] + MAX_BUCKETS * raw_prob)
            / (target_counts.total() + MAX_BUCKETS)
            / raw_prob
        )

    corpus = make_documents_df(spark, make_document_rows(texts))
    for row in resample(
        corpus, fit_log_ratios(corpus.filter("doc_id < 2"), corpus, MAX_BUCKETS), 1.0
    ).collect():
        assert row["log_weight"] == pytest.approx(
            sum(map(log_ratio, ngrams(texts[row["doc_id"]])))
        )
        assert row["selected"] == bool(texts[row["doc_id"]])


def test_selects_top_gumbel_keys_and_matches_held_out_target(spark):
    rng = random.Random(14)
    target = make_documents_df(
        spark, make_document_rows(random_text(rng, 100, "south") for _ in range(100))
    )
    corpus = make_documents_df(
        spark,
        make_document_rows(
            random_text(rng, 80, "north" if i % 4 else "south") for i in range(400)
        ),
    )
    log_ratios = fit_log_ratios(target, corpus, buckets=2000)
    rows = sorted(
        resample(corpus, log_ratios, 0.2).collect(), key=lambda row: -row["gumbel_key"]
    )
    assert [row["selected"] for row in rows] == [True] * 80 + [False] * 320
    assert all(row["doc_id"] % 4 == 0 for row in rows[:80])
    assert_same_rows(
        resample(corpus.repartition(5), log_ratios, 0.2), (row.asDict() for row in rows)
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_sampling_returns_full_rows_with_duplicate_or_null_ids(spark, share):
    rng = random.Random(19)
    # Identify texts by word count, since IDs are duplicated or null.
    rows = [
        make_document(num_words % 3 or None, random_text(rng, num_words) or None)
        for num_words in [*range(30), 7, 8]
    ]
    corpus = make_documents_df(spark, rows).withColumnRenamed("n_chars", "score")
    log_ratios = np.linspace(-1, 1, 50)
    selected_lengths = {
        row["n_words"]
        for row in resample(corpus, log_ratios, share).filter("selected").collect()
    }
    sampled_df = sample_documents(corpus, log_ratios, share).withColumnRenamed(
        "score", "n_chars"
    )
    assert_same_rows(
        sampled_df,
        (row for row in rows if len(spaced_words(row["text"])) in selected_lengths),
    )
    assert abs(sampled_df.count() - 31 * share) < 2
    assert "Exchange" not in sampled_df._jdf.queryExecution().executedPlan().toString()


def test_ranks_by_full_log_weight_plus_gumbel_noise_at_any_text_length(spark):
    rng = random.Random(28)
    corpus = make_documents_df(
        spark,
        make_document_rows(
            random_text(rng, num_words)
            for num_words in [10, 100, 256, 257, 1000, 5000] * 10
        ),
    )
    uniform_draws = dict(
        corpus.select(
            "doc_id", uniform_draw(lit(0), col("doc_id"), col("text"))
        ).collect()
    )
    rows = resample(corpus, np.linspace(-0.05, 0.05, 50), 0.5).collect()
    rows.sort(
        key=lambda row: row["log_weight"]
        - math.log(-math.log(uniform_draws[row["doc_id"]]))
    )
    assert [row["selected"] for row in rows] == [False] * 30 + [True] * 30


def test_samples_documents_in_proportion_to_weight(spark):
    # With the same ratio for every n-gram, two unigrams plus their bigram weigh three times as much as one unigram.
    corpus = make_documents_df(spark, make_document_rows(["one", "two words"] * 20_000))
    sampled_rows = (
        resample(corpus, np.full(1, math.log(3) / 2), 0.04).filter("selected").collect()
    )
    assert len(sampled_rows) == 1600
    assert sum(row["n_words"] == 2 for row in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(0.75, abs=0.035)
