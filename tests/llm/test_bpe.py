import hashlib
import json
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchledger.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from pitchledger.llm.bpe_merges import INSIDE, MergeTable
from pitchledger.llm.queries import token_round_trips
from pitchledger.llm.words import to_list_array, lengths_to_offsets
from tests.llm.corpus import make_edge_case_texts, make_documents_df, make_document_rows
from tests.support.tables import assert_same_rows, read_rows


def reference_apply_merges(merges, word):
    for left, right, merged in merges:
        word, input_tokens = [], word
        for token in input_tokens:
            word[-1:] = (
                [merged]
                if [*word[-1:], token] == [left, right]
                else [*word[-1:], token]
            )
    return word


def random_merges(rng, alphabet_size):
    """Generate random merge rules that, unlike trained ones, can include unreachable tokens."""
    merges = {}
    token_symbols = [[symbol] for symbol in range(alphabet_size)]
    for _ in range(rng.randrange(40)):
        left, right = (int(len(token_symbols) * rng.random() ** 2) for _ in range(2))
        if (left, right) not in merges and len(
            merged_symbols := token_symbols[left] + token_symbols[right]
        ) <= 6:
            merges[left, right] = len(token_symbols)
            token_symbols.append(merged_symbols)
    return [(*pair, merged) for pair, merged in merges.items()], token_symbols


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_random_merge_tables_match_reference_encoding(letters):
    rng = random.Random(letters)
    for _ in range(40):
        merges, token_symbols = random_merges(rng, letters)
        table = MergeTable(merges, len(token_symbols))
        words = [
            rng.choices(
                range(letters), [9, 2, 1][:letters], k=rng.choice([1, 3, 8, 20, 150])
            )
            for _ in range(30)
        ]
        tokens, offsets = table.encode(
            np.concatenate(words), lengths_to_offsets(list(map(len, words)))
        )
        assert to_list_array(tokens, offsets).to_pylist() == [
            reference_apply_merges(merges, word) for word in words
        ]

        pairs = rng.choices(
            list(np.ndindex(len(token_symbols), len(token_symbols))), k=100
        )
        pairs = [
            pair
            for pair in pairs
            if all(
                reference_apply_merges(merges, token_symbols[token]) == [token]
                for token in pair
            )
        ]
        expected = [
            reference_apply_merges(merges, token_symbols[left] + token_symbols[right])
            == [left, right]
            for left, right in pairs
        ]
        assert table.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_merging_only_for_words_with_invalid_proposals(monkeypatch):
    a, b, c, bc, ab = range(5)
    table = MergeTable([(b, c, bc), (a, b, ab)], 5)
    symbols = np.array([a, b, a, a, b, c])
    offsets = np.array([0, 3, 6])
    assert table.propose(symbols, offsets).tolist() == [ab, INSIDE, a, ab, INSIDE, c]
    merge_calls, original_merge = [], table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda tokens, word_ids: merge_calls.append(word_ids.tolist())
        or original_merge(tokens, word_ids),
    )
    assert table.encode(symbols, offsets)[0].tolist() == [ab, a, a, bc]
    assert merge_calls == [[1, 1, 1]]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return BytePairTokenizer(path), Tokenizer.from_file(path)


def test_edge_case_encoding_and_decoding_match_reference(spark, tokenizers):
    tokenizer, reference = tokenizers
    rng = random.Random(20)
    texts = [
        *make_edge_case_texts(rng, 3000),
        "x" * 100_001,
        "".join(rng.choices("etaoinsh", k=30_000)),
        "= " + " " * 999,
    ]
    for row in decode_ids(
        encode_texts(make_documents_df(spark, make_document_rows(texts)), tokenizer),
        tokenizer,
    ).collect():
        assert (
            row["ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)


def test_encoding_matches_reference_across_unicode_ranges(tokenizers):
    tokenizer, reference = tokenizers
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 3),
        sys.maxunicode,
    ]
    texts = [f"a{chr(code_point)}b 1{chr(code_point)}" for code_point in code_points]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


def test_decoding_random_ids_matches_reference_and_skips_nulls(tokenizers):
    tokenizer, reference = tokenizers
    rng = random.Random(21)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(rng.randrange(9))]
        for _ in range(2000)
    ]
    decoded = tokenizer.decode(
        pa.array([*([None, -1, *ids] for ids in id_lists), None], pa.list_(pa.int32()))
    )
    assert decoded == [*reference.decode_batch(id_lists, skip_special_tokens=False), ""]


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("pre_tokenizer", {"add_prefix_space": True}),
        ("normalizer", {"type": "NFKC"}),
        ("decoder", {"type": "Fuse"}),
    ],
)
def test_rejects_unsupported_tokenizer_options(tokenizer_dir, tmp_path, part, change):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_bytes())
    (tmp_path / "changed.json").write_text(
        json.dumps(config | {part: (config[part] or {}) | change})
    )
    with pytest.raises(ValueError, match="the tokenizer must have"):
        BytePairTokenizer(f"{tmp_path}/changed.json")


@pytest.mark.parametrize(
    "merges",
    [[(0, 1, 2), (1, 0, 2)], [(3, 0, 2), (0, 1, 3)]],
    ids=["made twice", "used early"],
)
def test_rejects_merges_with_duplicate_outputs_or_forward_references(merges):
    with pytest.raises(ValueError, match="one merge only"):
        MergeTable(merges, 4)


def test_round_trip_query_digests_match_reference(spark, data_dir, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))

    def build_expected_row(row):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }

    assert_same_rows(
        token_round_trips(spark, data_dir),
        map(build_expected_row, read_rows(data_dir, "documents")),
    )
