"""DataFrame steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitchledger.llm.words import SLICE_BYTES, iter_text_slices
from pitchledger.sources.scratch import materialize

# An id filter has at most this many rows of two longs, however many ids it holds.
FILTER_WORDS = 1 << 20


class Summary(NamedTuple):
    """Replaces an operator's bulky results by ``fields``, before they leave the Python worker that computed them.

    ``compute`` gets the results of a slice by name, and returns an array or list for each field.
    """

    compute: Callable[[Mapping[str, Any]], Mapping[str, Any]]
    fields: str


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def make_text_udf(
    compute: Callable[..., Mapping[str, Any]],
    fields: str,
    setup: Callable[[], Any] | None = None,
    slice_bytes: int = SLICE_BYTES,
    summary: Summary | None = None,
) -> Callable[..., Column]:
    """A column function from a text, and any further columns, to a struct of ``fields``.

    ``compute`` gets Arrow slices of about ``slice_bytes`` of whole texts, and returns an array or list for each field.
    ``setup`` runs once per task, and its result is passed to ``compute`` first.
    """
    struct_type = StructType.fromDDL(summary.fields if summary else fields)
    arrow_fields = list(to_arrow_type(struct_type))

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = [setup()] if setup else []
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for run in iter_text_slices(columns[0], slice_bytes):
                results = compute(*state, *(column[run] for column in columns))
                results = summary.compute(results) if summary else results
                arrays = [
                    pa.array(results[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # The worker now waits for another task, and would keep its largest slice's memory meanwhile.
        pa.default_memory_pool().release_unused()

    over_batches.__name__ = compute.__name__
    return arrow_udf(over_batches, struct_type)


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, in place of any of the same name."""
    name = unique_column_name(rows, "fields")
    # A filter is not pushed through a generator, so filtering on a field does not compute the struct a second time.
    rows = rows.withColumn(name, explode(array(struct)))
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def word_count(text: Column | str) -> Column:
    """The number of runs between ASCII white space, and 0 for a null text."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def tiebreaker_key(documents: DataFrame) -> Column:
    """A sort key that decides between rows with one id and text, whatever the types of their other columns."""
    others = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    return F.struct(*others).cast("string")


def id_filter(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """A bit map of fixed size in which the bit of every id of ``rows`` is set."""
    word, bit = _filter_bit_position(id_column)
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    return materialize(
        rows.groupBy(word.alias("word")).agg(bits.alias("bits")), "id-filter"
    )


def with_filter_flag(
    rows: DataFrame, bit_map: DataFrame, flag: str, id_column: str = "doc_id"
) -> DataFrame:
    """Flag, without a shuffle, every row whose id went into an ``id_filter``, and by chance some others."""
    word, bit = _filter_bit_position(id_column)
    key = unique_column_name(rows, "filter_word")
    joined = rows.join(
        broadcast(bit_map.toDF(key, flag)), word == col(key), "left"
    ).drop(key)
    return joined.withColumn(flag, getbit(flag, bit).eqNullSafe(1))


def prefilter_by_id(
    rows: DataFrame, others: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Thin out rows before a join to ``others`` by an id, so that few are shuffled in vain."""
    flag = unique_column_name(rows, "flagged")
    return (
        with_filter_flag(rows, id_filter(others, id_column), flag, id_column)
        .where(flag)
        .drop(flag)
    )


def semi_join_by_id(
    rows: DataFrame, others: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """A semi join that shuffles ids, and of the wide rows only those whose bit both a wanted and another id have."""
    ids = others.select(id_column)
    flag = unique_column_name(rows, "doubtful")
    likely = prefilter_by_id(rows, ids, id_column)
    unwanted = likely.select(id_column).distinct().join(ids, id_column, "left_anti")
    flagged = with_filter_flag(likely, id_filter(unwanted, id_column), flag, id_column)
    confirmed = flagged.where(flag).join(ids, id_column, "left_semi")
    return flagged.where(~col(flag)).unionByName(confirmed).drop(flag)


def _filter_bit_position(id_column: str) -> tuple[Column, Column]:
    # As text, an id hashes alike in tables that store it with different widths.
    hashed = xxhash64(col(id_column).cast("string"))
    return pmod(hashed, lit(FILTER_WORDS)), shiftrightunsigned(hashed, 58).cast("int")


def sample_by_label(
    examples: DataFrame, label: str, label_bytes: int, total_bytes: int
) -> dict[Any, list[str]]:
    """Distinct non-empty texts for each non-null label, chosen and ordered by their hash.

    A label gets ``label_bytes`` of text, or its equal share of ``total_bytes`` if that is less, plus at most one text.
    """
    texts = examples.select(col(label).alias("label"), *_text_keys(), "text")
    return _collect_texts_by_label(
        _fill_label_quotas(texts, label, label_bytes, total_bytes)
    )


def sample_by_label_table(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    label_bytes: int,
    total_bytes: int,
) -> dict[Any, list[str]]:
    """``sample_by_label`` of the documents joined to ``labels`` by ``doc_id``.

    The sample is chosen from sizes and hashes alone, so only the texts in it are shuffled.
    """
    keys = documents.select("doc_id", *_text_keys()).join(
        labels.select("doc_id", label), "doc_id"
    )
    keys = materialize(
        keys.select(col(label).alias("label"), "draw", "bytes"), "sample-keys"
    )
    # Every chosen text starts at another byte of a share, so at most `total_bytes` rows are broadcast.
    chosen = broadcast(_fill_label_quotas(keys, label, label_bytes, total_bytes))
    return _collect_texts_by_label(
        documents.select(*_text_keys(), "text")
        .join(chosen, ["draw", "bytes"])
        .distinct()
    )


def _text_keys() -> tuple[Column, Column]:
    return uniform_draw(col("text")).alias("draw"), octet_length("text").alias("bytes")


def _fill_label_quotas(
    texts: DataFrame, label: str, label_bytes: int, total_bytes: int
) -> DataFrame:
    """The distinct ``(label, draw, bytes, ...)`` rows that fill each label's share, with the bytes ``before`` them."""
    texts = texts.where("label IS NOT NULL AND bytes > 0")
    # A label with a share under a kilobyte could not be learned.
    most_labels = total_bytes // 1024
    totals = (
        texts.groupBy("label")
        .agg(F.count("*"), F.sum("bytes"))
        .limit(most_labels + 1)
        .collect()
    )
    if len(totals) > most_labels:
        raise ValueError(
            f"{label} has more than {most_labels} values, too many for a sample of {total_bytes} bytes"
        )
    share = min(label_bytes, total_bytes // max(len(totals), 1))
    # Thinning in the scan leaves each label about twice its share, so that no task sorts more than that.
    rates = [
        (value, max(2 * share / size, 32 / count)) for value, count, size in totals
    ]
    rate_type = StructType([texts.schema["label"]]).add("rate", "double")
    in_hash_order = Window.partitionBy("label").orderBy(*texts.columns[1:])
    return (
        texts.join(
            broadcast(texts.sparkSession.createDataFrame(rates, rate_type)), "label"
        )
        .where("draw < rate")
        .drop("rate")
        .distinct()
        .withColumn("before", F.sum("bytes").over(in_hash_order) - col("bytes"))
        .where(col("before") < share)
    )


def _collect_texts_by_label(chosen: DataFrame) -> dict[Any, list[str]]:
    sample: dict[Any, list[str]] = {}
    for value, _, text in sorted(chosen.select("label", "before", "text").collect()):
        sample.setdefault(value, []).append(text)
    return sample


def uniform_draw(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that looks random, but is the same in every rerun and task retry."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)
