import random
import re

import pytest

from pitchledger.llm import exact_dedup, frames
from pitchledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from pitchledger.operators import grouping
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_document_rows,
    random_text,
)
from tests.support.tables import assert_same_rows


def normalised_text(row):
    return re.sub(r"[ \t-\r]+", " ", row["text"] or "")


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["roomy", "full filter and few broadcasts"]
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(frames, "FILTER_WORDS", 1)
        monkeypatch.setattr(grouping, "BROADCAST_GROUPS", 4)
    rng = random.Random(1)
    prefix = random_text(rng, 60)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a  b",
        "a\tb",
        "a \v\f\rb",
        " a b",
        "A b",
        "a\xa0b",
        "a\x1cb",
    ]
    texts += [f"{prefix} {suffix}" for suffix in ("x", "y", "x", "xx")] + [prefix] * 40
    rows = make_document_rows(
        rng.sample(texts, len(texts)) + [random_text(rng, 3) for _ in range(60)]
    )
    expected = []
    for row in rows:
        ids = [
            other["doc_id"]
            for other in rows
            if normalised_text(other) == normalised_text(row)
        ]
        expected.append(
            row
            | {
                "keep_id": min(ids),
                "group_size": len(ids),
                "kept": row["doc_id"] == min(ids),
            }
        )
    assert_same_rows(mark_exact_copies(make_documents_df(spark, rows)), expected)
    deduplicated_rows = [
        rows[marked_row["doc_id"]] for marked_row in expected if marked_row["kept"]
    ]
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, rows)), deduplicated_rows
    )


def test_only_texts_with_same_length_and_prefix_are_candidates(spark):
    rows = make_document_rows(["abc1", "abc2", "xyz1", "abc12"])
    flagged_df = exact_dedup._flag_duplicate_candidates(
        make_documents_df(spark, rows), 3, "survives"
    )
    assert sorted(flagged_df.filter("survives").select("text").collect()) == [
        ("abc1",),
        ("abc2",),
    ]


def test_null_ids_rank_last_and_identical_rows_are_deduplicated(spark):
    rows = [
        make_document(None, "a"),
        make_document(7, "a"),
        make_document(7, "a"),
        make_document(7, "b"),
        *[make_document(None, "c")] * 2,
    ]
    marked_df = mark_exact_copies(make_documents_df(spark, rows)).select(
        "doc_id", "text", "keep_id", "group_size", "kept"
    )
    expected = [
        (None, "a", 7, 3, False),
        *[(7, "a", 7, 3, True), (None, "c", None, 2, True)] * 2,
        (7, "b", 7, 1, True),
    ]
    assert sorted(map(tuple, marked_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert_same_rows(drop_exact_duplicates(make_documents_df(spark, rows)), rows[2:5])
