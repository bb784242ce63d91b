import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from pitchledger.llm import shared_files
from pitchledger.llm.hash_arrays import HashArrays, MappedArrays, assign_shards
from pitchledger.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from pitchledger.llm.packed_counts import Counts, Routing, count_texts
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    random_text,
    spaced_words,
)


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        for ngram, count in (
            entry for counts in self.counts.values() for entry in counts.items()
        ):
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def estimate(n):
        if all(n[k] for k in range(1, 5)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        tokens = ["start"] * (self.order - 1) + spaced_words(text) + ["end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[context] * lower_order_prob)
            / self.totals[context]
            if self.totals[context]
            else lower_order_prob
        )


@pytest.mark.parametrize(("order", "shard_tokens"), [(1, 10**6), (3, 700), (4, 10**6)])
def test_scores_match_reference_kneser_ney(spark, tmp_path, order, shard_tokens):
    rng = random.Random(9)
    train = [
        None,
        "",
        "KA ka\0 É é",
        "la " * 300,
        *(random_text(rng, rng.randrange(60)) for _ in range(150)),
    ]
    train += train[10:30] + train[10:16] + train[10:12]
    train_language_model(
        make_documents_df(spark, make_document_rows(train)),
        order,
        f"{tmp_path}/a model",
        shard_tokens,
        fan_out=4,
    )
    model = load_language_model(spark, f"{tmp_path}/a model")
    reference = ReferenceKneserNey(train, order)
    counts = Counter(ngram[-1] for text in train for ngram in reference.ngrams(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    context = reference.ngrams(train[10])[3][:-1]
    assert sum(
        reference.probability((*context, word)) for word in [*counts, "unknown"]
    ) == pytest.approx(1)

    texts = [
        *train[:20],
        "never seen before",
        *(random_text(rng, 50) for _ in range(20)),
    ]
    for row in score_texts(
        make_documents_df(spark, make_document_rows(texts)), model
    ).collect():
        ngrams = reference.ngrams(row["text"])
        base_score = sum(
            math.log10(
                (counts[ngram[-1]] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for ngram in ngrams
        )
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        n_known = sum(ngram[-1] in counts for ngram in ngrams)
        assert row[-5:] == pytest.approx(
            (len(ngrams), n_known, base_score, score, 10 ** (-score / len(ngrams))),
            rel=1e-9,
        )


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_texts(
        make_documents_df(spark, make_document_rows(["a b"])), model
    ).first()[-5:] == (3, 0, 0.0, 0.0, 1.0)


@pytest.mark.parametrize("remote", [False, True], ids=["mounted", "fetched"])
@pytest.mark.parametrize(("size", "shards"), [(0, 3), (1, 3), (5000, 3), (5000, 301)])
def test_lookup_returns_stored_counts_and_zero_for_missing_keys(
    spark, tmp_path, monkeypatch, size, shards, remote
):
    if remote:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            shared_files,
            "_resolve",
            lambda uri: (remote_fs, uri.removeprefix("file:/")),
        )
    hashes = np.random.default_rng(1).integers(0, 2**64, 2 * size + 9, np.uint64)
    stored_hashes = np.sort(hashes[:size])
    arrays = HashArrays(f"file:{tmp_path}", 2, shards, shards // 2 + 1)
    for file_index, file_shards in enumerate(np.array_split(range(shards), 2)):
        with arrays.writer(file_index) as add_shard:
            for shard_hashes in (
                stored_hashes[assign_shards(stored_hashes, shards) == shard]
                for shard in file_shards
            ):
                add_shard(shard_hashes, [shard_hashes % 7, shard_hashes >> 20])
    is_stored = np.arange(len(hashes)) < size
    assert np.array_equal(
        MappedArrays(arrays).lookup(hashes),
        [hashes % 7 * is_stored, (hashes >> 20) * is_stored],
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_blocks_per_text_slice_are_bounded_regardless_of_shard_count(spark):
    def fake_count(_texts):
        return Counts([np.arange(50_000, dtype=np.uint32)], [np.ones(50_000, np.uint8)])

    blocks_df = count_texts(
        make_documents_df(spark, make_document_rows(["one slice"])),
        fake_count,
        Routing(6000, 20),
    )
    assert (
        Routing(6000, 20).spans() == [400, 20, 1]
        and blocks_df.filter("tallies IS NULL").count() == 15
    )
