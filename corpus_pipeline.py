"""Build a training corpus from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Null and duplicate
values are handled as documented by the underlying operator, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pitchledger.llm.decontamination import find_contamination
from pitchledger.llm.exact_dedup import drop_exact_duplicates
from pitchledger.llm.jaccard_join import drop_near_duplicates
from pitchledger.llm.language_id import identify_languages, learn_dictionaries
from pitchledger.llm.mixing import mix_sources, cyclic_weights
from pitchledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from pitchledger.sources.scratch import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    dictionaries: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    If ``dictionaries`` is not given, they are learned from the ``lang`` column. Raises ``ValueError`` rather than
    dropping every document if some text contains letters but there are no language labels, as in a raw crawl.
    """
    _set_default_arrow_batch_size(spark)
    dictionaries = dictionaries or learn_dictionaries(docs)
    if not dictionaries and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document has a lang to learn from; pass dictionaries that were learned from other texts"
        )
    identified_df = identify_languages(_nest_input_row(docs), dictionaries)
    return identified_df.filter("NOT rejected").select("document.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard threshold 0.8), keeping the smallest id per connected component."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and strip those passages from the rest."""
    _set_default_arrow_batch_size(spark)
    contamination_df = find_contamination(
        _nest_input_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    cleaned = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(col("n_hit") > 0, cleaned).otherwise(col("document"))
    return (
        contamination_df.filter("NOT contaminated")
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, assigned cyclically from 5, 2, 1.

    Returns one row per document and ``epoch``. No other column is added or replaced.
    """
    mixed_df = mix_sources(
        _nest_input_row(docs.drop("epoch"), "doc_id", "source"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return mixed_df.select("document.*", "epoch")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result goes to ``spark.checkpoint.dir`` as Parquet and is reread."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Each task holds several copies of a batch, on and off heap, and no operator processes more than this at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def _nest_input_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``text`` and ``input_cols``, and nest the full row in a struct so operator output cannot overwrite it."""
    return docs.select("text", *input_cols, struct("*").alias("document"))
