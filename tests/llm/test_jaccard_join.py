import random

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm import jaccard_groups
from pitchledger.llm.chosen_path import (
    ChosenPathSettings,
    find_candidate_edges,
    compute_minhash_sketches,
    find_component_roots,
)
from pitchledger.llm.jaccard_join import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_exact_links,
    jaccard_classes,
)
from pitchledger.llm.jaccard_tiles import compute_jaccard_similarities
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_document_rows,
    random_text,
    spaced_words,
    words,
)
from tests.support.tables import assert_same_rows


def shingle_set(text):
    tokens = spaced_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def brute_force_classes(texts):
    shingle_sets = list(map(shingle_set, texts))
    links = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        }
        for left in shingle_sets
    ]
    for doc_id, members in enumerate(links):
        while (
            expanded := members.union(*(links[member] for member in members))
        ) != members:
            members = expanded
        counts = {"class_size": len(members), "n_links": len(links[doc_id]) - 1}
        yield {
            "doc_id": doc_id,
            "class_id": min(members),
            **counts,
            "kept": doc_id == min(members),
        }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    chain_words = words(rng, 400)
    threshold_words = words(rng, 105, "south")
    texts = [
        None,
        "",
        " \n",
        "short one",
        "Short\tone",
        "short two",
        "la " * 9,
        "la " * 90,
    ]
    texts += [original] * 30 + [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3, 4, 9]))
        for _ in range(150)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 60))}" for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    # The first two have a Jaccard similarity of exactly 0.8; the first and third fall just below that.
    texts += [" ".join(threshold_words[:size]) for size in (84, 104, 105)] + [
        random_text(rng, 40) for _ in range(50)
    ]
    return rng.sample(texts, len(texts))


def test_jaccard_similarities_match_python_sets(texts):
    shingles = list(map(shingle_set, texts))
    left = np.arange(0, len(texts), 3)
    right = np.arange(len(texts))
    expected = [
        [len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) for b in right]
        for a in left
    ]
    assert (
        compute_jaccard_similarities(pa.array(texts), left, right, 5).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"search": ChosenPathSettings(bucket_limit=6), "block_bytes": 20_000}],
    ids=["defaults", "deep splits and many tiles"],
)
def test_classes_and_links_match_brute_force(spark, texts, options):
    assert_same_rows(
        jaccard_classes(make_documents_df(spark, make_document_rows(texts)), **options),
        brute_force_classes(texts),
    )


def test_deduplication_keeps_one_document_per_class(spark, texts):
    rows = make_document_rows(texts)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows + rows[:40]), block_bytes=20_000
    )
    assert_same_rows(
        deduplicated_df,
        (rows[row["doc_id"]] for row in brute_force_classes(texts) if row["kept"]),
    )


def fill_template(rng, template, num_fields, cardinality):
    tokens = template.split()
    for index in range(10, len(tokens), len(tokens) // num_fields):
        tokens[index] = f"value{rng.randrange(cardinality)}"
    return " ".join(tokens)


def make_large_groups(rng, group_size):
    """Build three groups: fully linked template pages, unlinked template pages, and a chain of overlapping texts."""
    chain_words = words(rng, 200 + 10 * group_size)
    template = random_text(rng, 300)
    pages = (
        [fill_template(rng, template, num_fields, 10**9) for _ in range(group_size)]
        for num_fields in (4, 8)
    )
    return [
        *pages,
        [
            " ".join(chain_words[start : start + 200])
            for start in range(0, 10 * group_size, 10)
        ],
    ]


def compute_group_links(spark, groups, block_bytes, count_links=True):
    """Return the class ID and link count of every member, as one array per group."""
    group_ids = [group_id for group_id, texts in enumerate(groups) for _ in texts]
    members = pa.table(
        {
            "area": group_ids,
            "node": range(len(group_ids)),
            "copies": [1] * len(group_ids),
            "text": sum(groups, []),
        }
    )
    members = members.append_column(
        "lowest", [[min(map(hash, shingle_set(text))) for text in sum(groups, [])]]
    )
    links = find_exact_links(
        spark.createDataFrame(members).coalesce(4), 0.8, 5, block_bytes, count_links
    ).toArrow()
    nodes, hubs, link_counts = (column.to_numpy() for column in links.columns)
    node_stats = np.column_stack(
        [
            find_component_roots(len(group_ids), nodes, hubs),
            np.bincount(nodes, link_counts, len(group_ids)),
        ]
    )
    return [
        node_stats[np.equal(group_ids, group_id)] - [group_ids.index(group_id), 0]
        for group_id in range(len(groups))
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_filters_preserve_all_links_across_group_structures(spark, count_links):
    rng = random.Random(25)
    template, variant = (
        original := random_text(rng, 200)
    ), f"{original} {random_text(rng, 30)}"
    groups = [
        *make_large_groups(rng, 80),
        [fill_template(rng, template, 6, 3) for _ in range(150)],
        [
            fill_template(
                rng,
                rng.choice([template, variant]),
                rng.randint(1, 4),
                rng.choice([2, 9999]),
            )
            for _ in range(150)
        ],
        [
            apply_random_edits(
                rng, template[rng.choice([0, 0, 100, 200]) :], rng.randint(0, 7)
            )
            for _ in range(200)
        ],
    ]
    for texts, actual in zip(
        groups, compute_group_links(spark, groups, 12_000, count_links)
    ):
        expected = np.array(
            [(row["class_id"], row["n_links"]) for row in brute_force_classes(texts)]
        )
        assert (
            actual[:, : 1 + count_links].tolist()
            == expected[:, : 1 + count_links].tolist()
        )


def test_comparisons_are_skipped_for_templates_and_linear_for_chains(
    spark, monkeypatch
):
    def materialize_spy(df, name, materialize=jaccard_groups.materialize):
        materialized[name] = materialize(df, name)
        return materialized[name]

    materialized, group_size = {}, 3000
    monkeypatch.setattr(jaccard_groups, "materialize", materialize_spy)
    linked, unlinked, chain = compute_group_links(
        spark, make_large_groups(random.Random(26), group_size), BLOCK_BYTES // 8
    )
    assert (
        (linked == [0, group_size - 1]).all()
        and not unlinked[:, 1].any()
        and (chain[2:-2] == [0, 4]).all()
    )
    assert dict(materialized["profiles"].groupBy("area").count().collect()) == {
        0: 1,
        1: 1,
        2: group_size,
    }
    ((group_id, num_visits),) = materialized["visits"].groupBy("area").count().collect()
    assert group_id == 2 and num_visits < 8 * group_size


def test_candidates_meet_target_recall_at_threshold_and_exclude_dissimilar_pairs(spark):
    num_pairs, rng = 1000, np.random.default_rng(8)
    elements = rng.integers(0, 2**63, (2 * num_pairs, 150)).astype(np.uint64)
    similar = elements[:num_pairs]
    dissimilar = elements[num_pairs:]
    members = np.block(
        [
            [similar[:, :90], similar[:, 10:100]],
            [dissimilar[:, :90], dissimilar[:, 60:]],
        ]
    )
    table = pa.table(
        {
            "node": range(4 * num_pairs),
            "sketch": compute_minhash_sketches(
                members.ravel(), np.arange(4 * num_pairs + 1) * 90
            ),
        }
    )
    # With a bucket limit of one and a single pass, a pair must share a bucket after every split.
    settings = ChosenPathSettings(
        recall=0.9, bucket_limit=1, splits_per_pass=12, passes=1
    )
    edges = (
        find_candidate_edges(spark.createDataFrame(table), settings)
        .filter("left != right")
        .collect()
    )
    assert all(left // 2 == right // 2 < num_pairs for left, right in edges)
    assert 0.88 < len(edges) / num_pairs < 0.97
    assert settings.runs() < ChosenPathSettings().runs()
