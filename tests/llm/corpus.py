"""Helpers for building small synthetic corpora."""

import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "ka ro shi ten mu ga bo ni wa su".split(),
    "south": "el ción que ña dor ie ues lla im ón".split(),
    "east": "ли на ков ств про же ды ша му зе".split(),
}


def words(rng, num_words, lang="north"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng, num_words, lang="north"):
    return " ".join(words(rng, num_words, lang))


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_document(doc_id, text, lang="north", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_document_rows(texts, **overrides):
    return [
        make_document(doc_id, text, **overrides) for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).coalesce(2)


def spaced_words(text):
    return (text or "").encode().lower().split()


def plain_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def make_edge_case_texts(rng, count):
    # Synthetic test inputs built from characters and tokens that tokenizers treat specially.
    fragments = [
        *"'''stmdA1²!İΣ\0\n\t\x1c\x85\xa0 ▁\U0001f600",
        "re",
        "ve",
        "ll",
        "é",
        "é",
        "日本",
        "the",
    ]
    fragments += [
        " ",
        " ",
        " ",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<0x41>",
    ]
    return [
        None,
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)),
    ]
