import random
from itertools import product

import pytest
import zstandard

from pitchledger.llm.frames import sample_by_label
from pitchledger.llm.language_id import identify_languages, learn_dictionaries
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    make_document_rows,
    plain_words,
    random_text,
)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    rows = [
        make_document(0, random_text(rng, 50, lang), lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    return make_documents_df(
        spark,
        [
            *rows,
            *rows[:9],
            make_document(0, "unlabelled", None),
            make_document(0, None, "mute"),
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return learn_dictionaries(examples, dictionary_bytes=8000)


def test_sample_is_bounded_distinct_and_independent_of_partitioning(examples):
    sample = sample_by_label(examples, "lang", 8000, 9000)
    assert sample == sample_by_label(
        examples.repartition(7), "lang", 8000, 9000
    ) and set(sample) == set(SYLLABLES)
    for texts in sample.values():
        assert len("".join(texts[:-1]).encode()) < 3000 <= len("".join(texts).encode())
        assert len(set(texts)) == len(texts)
    with pytest.raises(ValueError, match="more than 2 values"):
        sample_by_label(examples, "lang", 8000, 2048)


def test_classifies_unseen_texts_regardless_of_case_and_punctuation(
    spark, dictionaries
):
    rng = random.Random(4)
    transforms = [str, str.upper, lambda text: text.replace(" ", "!! | ")]
    cases = product(SYLLABLES, transforms, (8, 900))
    rows = [
        make_document(0, transform(random_text(rng, num_words, lang)), lang)
        for lang, transform, num_words in cases
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows), dictionaries
    ).collect()
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] < 1 and not row["rejected"]
        for row in predictions
    )


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rng = random.Random(5)
    north_text = random_text(rng, 3000)
    south_text = random_text(rng, 12_000, "south")
    texts = [
        f"{north_text} {south_text}",
        "ο γρήγορος σκύλος τρέχει στο δάσος",
        "12 + 3 = 15",
        "",
        None,
    ]
    predictions = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, make_document_rows(texts)), dictionaries
        )
    )
    assert (predictions[0]["lang_pred"], predictions[0]["rejected"]) == ("south", False)
    assert predictions[1]["lang_pred"] in SYLLABLES and predictions[1]["rejected"]
    assert [predictions[doc_id][-3:] for doc_id in (2, 3, 4)] == [
        ("und", 0.0, True)
    ] * 3


def test_predicts_sole_language_or_undetermined_without_dictionaries(spark):
    docs_df = make_documents_df(spark, make_document_rows(["hello"]))
    assert identify_languages(docs_df, {"only": b"a"}).first()[-3:] == (
        "only",
        1.0,
        False,
    )
    assert identify_languages(docs_df, {}).first()[-3:] == ("und", 0.0, True)


def reference_compressed_size(text, dict_content):
    """Return the size in bytes of the text's words when compressed with zstandard in 4,096-byte frames."""
    settings = {
        "min_match": 4,
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=len(dict_content), **settings
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    data = b"\0".join([b"", *plain_words(text.lower()), b""])
    frames = (
        data[start : start + 4096] + b"\xff" * 32 for start in range(0, len(data), 4096)
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return sum(len(compressor.compress(frame)) for frame in frames)


def test_predictions_and_margins_match_reference_with_alphabetical_tie_break(
    spark, dictionaries
):
    rng = random.Random(30)
    dict_contents = {lang: content[:7000] for lang, content in dictionaries.items()}
    dict_contents["a twin"] = dict_contents["east"]
    texts = [
        f"{random_text(rng, num_words, lang).title()}!"
        for lang in SYLLABLES
        for num_words in (3, 40, 2000)
    ]
    predictions = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, make_document_rows(texts)), dict_contents
        )
    )
    for row in predictions.values():
        (best_size, lang), (second_size, _), *_ = sorted(
            (reference_compressed_size(row["text"], content), lang)
            for lang, content in dict_contents.items()
        )
        assert row[-3:] == (
            lang,
            1 - best_size / second_size,
            1 - best_size / second_size < 0.01,
        )
    assert predictions[8][-3:] == ("a twin", 0.0, True)
