import math
import random
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm.string_kernel import (
    DECAY,
    KernelSum,
    containment_scores,
    kernel_matrix,
)
from pitchledger.llm.toxicity import (
    ToxicityModel,
    fit_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_document_rows,
    random_text,
)

# Mild insults to insert into synthetic test sentences.
INSULTS = ["idiot", "dimwit", "blockhead", "pathetic"]


@cache
def features(string):
    padded = ["start", *string, "end"]
    weights = Counter()
    for indices in combinations(range(len(padded)), 3):
        weights[tuple(padded[i] for i in indices)] += DECAY ** (
            indices[2] - indices[0] - 2
        )
    return weights


def reference_containment(string, pattern):
    candidates = product(
        *(
            [i for i, byte in enumerate(string) if byte == pattern_byte]
            for pattern_byte in pattern
        )
    )
    spans = [
        indices[-1] - indices[0]
        for indices in candidates
        if list(indices) == sorted(set(indices))
    ]
    return DECAY ** (min(spans) / (len(pattern) - 1) - 1) if spans else 0


@cache
def plain_kernel(left, right):
    def dot(a, b):
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    left, right = features(left), features(right)
    return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))


def test_kernel_matches_brute_force_subsequence_counts():
    strings = [
        b"a",
        b"idiot",
        b"idxiot",
        b"aaaa",
        b"abababab",
        "réé".encode(),
        b"sixteen-letters!",
    ]
    strings += [b"what-an-idiot" * 3, b"ab" * 40, b"idiot".center(33, b"a")]
    string_array = pa.array(strings)
    coefficients = np.arange(4.0) - 1.5
    expected = np.array(
        [[plain_kernel(left, right) for right in strings[:4]] for left in strings]
    )
    assert kernel_matrix(string_array, string_array[:4]) == pytest.approx(
        expected, abs=1e-5
    )
    assert KernelSum(string_array[:4], coefficients)(string_array) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )
    for pattern, (row_indices, scores) in zip(
        [b"idiot", b"aa"], containment_scores(string_array, [b"idiot", b"aa"])
    ):
        actual = np.bincount(row_indices, scores, len(strings))
        assert actual == pytest.approx(
            [reference_containment(string, pattern) for string in strings]
        )


def test_long_string_kernel_is_independent_of_chunk_boundaries():
    strings = pa.array(
        [
            b"a" * offset + b"idiot" + b"a" * (9000 - offset)
            for offset in (1000, 4094, 8190)
        ]
    )
    similarities = kernel_matrix(strings, pa.array([b"idiot"]))[:, 0]
    assert similarities[0] > 0 and similarities == pytest.approx(
        similarities[0], rel=1e-5
    )


def make_sentence(rng, word=""):
    return f"{random_text(rng, rng.randint(2, 9))} {word} {random_text(rng, rng.randint(2, 9))}."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [(make_sentence(rng, rng.choice(INSULTS)), 1) for _ in range(120)] + [
        (make_sentence(rng), 0) for _ in range(500)
    ]
    rows += [(None, 1), ("", 0), ("idiot", None)]
    return train_toxicity(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(1), landmarks=64
    )


def test_classifies_held_out_sentences(spark, model):
    rng = random.Random(11)
    texts = [make_sentence(rng, INSULTS[i % 4] if i < 100 else "") for i in range(300)]
    rows_by_id = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, make_document_rows(texts)), model)
    )
    assert [rows_by_id[doc_id]["predicted"] for doc_id in range(300)] == [1] * 100 + [
        0
    ] * 200
    assert [rows_by_id[doc_id]["worst_word"] for doc_id in range(4)] == INSULTS


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(
    spark, model
):
    rng = random.Random(12)
    obfuscated = [
        "IDIOT",
        "i.d.i.o.t",
        "d i m w i t",
        "dim-wit",
        "idioot",
        "blockkhead",
        "blocxkhead",
        "pa*the*tic",
    ]
    obfuscated += [
        "ixdxixoxt",
        "bxlxoxcxkxhxexaxd",
        "dqizmvwjiyt",
        "whatanabsoluteidiotyouare",
        "dimwit".ljust(99, "z"),
    ]
    scored_rows = score_toxicity(
        make_documents_df(
            spark, make_document_rows(make_sentence(rng, word) for word in obfuscated)
        ),
        model,
    ).collect()
    assert [row["text"] for row in scored_rows if not row["predicted"]] == []


def test_worst_word_breaks_ties_by_byte_order(spark):
    scored_rows = score_toxicity(
        make_documents_df(spark, make_document_rows(["pear fig apple", "apple pear"])),
        ToxicityModel(),
    ).collect()
    assert [row["worst_word"] for row in scored_rows] == ["apple", "apple"]


@pytest.fixture(scope="module")
def phrase_model():
    rng = random.Random(33)
    toxic = [
        make_sentence(rng, insult) for insult in ["drop dead"] * 100 + ["idiot"] * 30
    ]
    return fit_sentences(
        toxic, [make_sentence(rng, word) for word in ["drop", "dead"] * 200], 64, 30.0
    )


def test_detects_toxic_phrases_composed_of_benign_words(spark, phrase_model):
    rng = random.Random(34)
    expected_labels = {
        "drop dead": 1,
        "DROP, d3ad": 1,
        "drop deaad": 1,
        "drop quite dead": 1,
        "justdropdeadnow": 1,
    }
    expected_labels |= {"drop": 0, "dead": 0, "dead drop": 0, "drop. Dead": 0}
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            make_documents_df(
                spark,
                make_document_rows(
                    make_sentence(rng, phrase) for phrase in expected_labels
                ),
            ),
            phrase_model,
        )
    )
    assert {
        phrase: rows_by_id[doc_id]["predicted"]
        for doc_id, phrase in enumerate(expected_labels)
    } == expected_labels
    assert rows_by_id[0]["worst_word"] == "drop dead"


def reference_score(model, text):
    def score_word(word):
        landmarks, coefficients, insults, weights = model.words
        kernels = [plain_kernel(word, landmark) for landmark in landmarks.to_pylist()]
        return (
            kernels @ coefficients
            + [reference_containment(word, insult) for insult in insults] @ weights
        )

    def score_pair(left, right):
        pairs = zip(model.phrases.firsts.to_pylist(), model.phrases.seconds.to_pylist())
        return [
            plain_kernel(left, first) * plain_kernel(right, second)
            for first, second in pairs
        ] @ model.phrases.coefficients

    words = text.encode().split()
    *_, second_score, top_score = sorted(
        max(
            [
                score_word(word),
                *(
                    DECAY**gap * score_pair(words[i - gap - 1], word)
                    for gap in range(min(i, 2))
                ),
            ]
        )
        - 1
        for i, word in enumerate(words)
    )
    return 1 / (
        1
        + math.exp(-np.dot(model.curve, [top_score, (top_score + second_score) / 2, 1]))
    )


def test_scores_match_reference_implementation(spark, phrase_model):
    rng = random.Random(35)
    phrases = [
        "",
        "idiot",
        "ixdxixoxt",
        "idiom",
        "drop dead",
        "drip so dead",
        "averylongwordwithanidiotinsideofit",
    ]
    texts = [make_sentence(rng, phrase).rstrip(".") for phrase in phrases * 2]
    for row in score_toxicity(
        make_documents_df(spark, make_document_rows(texts)), phrase_model
    ).collect():
        assert row["score"] == pytest.approx(
            reference_score(phrase_model, row["text"]), abs=1e-4
        )


def test_normalizes_leetspeak_homoglyphs_and_invisible_characters(spark, model):
    rng = random.Random(18)
    # Synthetic obfuscated spellings mapped to their normalized forms.
    normalized_forms = {
        "id1ot": "idiot",
        "1d10t": "idiot",
        "p4th3t1c": "pathetic",
        "ＤＩＭＷＩＴ": "dimwit",
        "𝐢𝐝𝐢𝐨𝐭": "idiot",
    }
    normalized_forms |= {
        "\u200b".join("dimwit"): "dimwit",
        "block\xadh3ad": "blockhead",
    }
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            make_documents_df(
                spark,
                make_document_rows(
                    make_sentence(rng, word) for word in normalized_forms
                ),
            ),
            model,
        )
    )
    assert [rows_by_id[doc_id][-2:] for doc_id in range(len(normalized_forms))] == [
        (word, 1) for word in normalized_forms.values()
    ]


def test_numbers_are_not_normalized_as_leetspeak(spark):
    model = fit_sentences(["you sot", "that sot"], ["you there", "that one"], 8, 30.0)
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            make_documents_df(spark, make_document_rows(["s0t", "507", "50t"])), model
        )
    )
    assert [rows_by_id[doc_id][-2:] for doc_id in range(3)] == [
        ("sot", 1),
        ("507", 0),
        ("50t", 0),
    ]


def test_long_text_is_not_truncated_and_text_without_words_scores_zero(spark, model):
    long_text = random_text(random.Random(13), 20_000)
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            make_documents_df(
                spark,
                make_document_rows(
                    [long_text + " idiot" * 200, long_text, None, "", "?!"]
                ),
            ),
            model,
        )
    )
    assert [rows_by_id[doc_id]["predicted"] for doc_id in (0, 1)] == [1, 0]
    assert [rows_by_id[doc_id][-3:] for doc_id in (2, 3, 4)] == [(0.0, None, 0)] * 3


@pytest.mark.parametrize(
    ("toxic", "clean", "predicted"),
    [
        ([], [], 0),
        ([], ["calm"], 0),
        (["idiot"], ["calm"], 0),
        (["!"], ["?"], 0),
        (["an idiot", "the idiot"], [], 1),
    ],
)
def test_fits_model_with_few_or_no_labels(spark, toxic, clean, predicted):
    scored_row = score_toxicity(
        make_documents_df(spark, make_document_rows(["idiot"])),
        fit_sentences(toxic, clean, 8, 30.0),
    ).first()
    assert scored_row["predicted"] == predicted
