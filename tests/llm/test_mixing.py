import random
from collections import Counter

import pytest

from pitchledger.llm import mixing
from pitchledger.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tests.llm.corpus import make_document, make_documents_df, random_text, spaced_words
from tests.support.tables import assert_same_rows

BUDGETS = [0.0, 0.3, 1.0, 2.5, 4.0]
# Source names are sorted by code point, so uppercase comes first and the emoji last.
SOURCES = {"Zed": 3, "abc": 900, "é": 150, "～": 40, "\U0001f600": 200, None: 100}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        make_document(
            doc_id, random_text(rng, rng.randrange(40)) or None, source=source
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def planned(spark, rows):
    return plan_mix(
        make_documents_df(spark, rows), cyclic_weights([5, 2, 1]), BUDGETS
    ).collect()


def redistribute_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = total - sum(capped.values())
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    rows, planned, budget
):
    sizes = Counter(row["source"] for row in rows for _ in spaced_words(row["text"]))
    targets = redistribute_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 2)), budget * sum(sizes.values())
    )
    for source, count in SOURCES.items():
        source_rows = [
            row for row in planned if (row["source"], row["budget"]) == (source, budget)
        ]
        assert len(source_rows) == count
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[source]] * count
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )
        copies = {row["copies"] for row in source_rows if row["size"]}
        assert max(copies) <= min(3, min(copies) + 1)


def test_smaller_budget_selects_subset_of_larger_budget(rows, planned):
    copies = {(row["doc_id"], row["budget"]): row["copies"] for row in planned}
    for row in rows:
        copies_by_budget = [copies[row["doc_id"], budget] for budget in BUDGETS]
        assert copies_by_budget == sorted(copies_by_budget)


def test_mix_is_independent_of_partitioning_and_bucket_width(
    spark, rows, planned, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    actual_df = plan_mix(
        make_documents_df(spark, rows[::-1]).repartition(5), cyclic_weights([5, 2, 1])
    )
    assert_same_rows(actual_df, (row.asDict() for row in planned if row["budget"] == 1))


def test_mix_upsamples_documents_and_drops_unweighted_sources(spark):
    rows = [
        make_document(1, "a b", source="rare"),
        make_document(2, "c d e f", source="spam"),
        make_document(3, "", source=None),
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), named_weights({"rare": 1, None: 1})
    )
    assert Counter(mixed_df.select("doc_id", "epoch").collect()) == {
        (1, 1): 1,
        (1, 2): 1,
        (1, 3): 1,
    }
