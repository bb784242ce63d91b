"""Parse the page fetch log and deduplicate it to the latest content per URL.

HTML makes up most of the data, so it is parsed in the scan task and only the extracted text is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pitchledger.functions import layouts, markup, urls
from pitchledger.operators.grouping import first_per_group

FETCH_ORDER = ("fetched_at", "fetch_id")

_PARSERS_BY_KIND = {
    urls.SQUAD: layouts.squad_content,
    urls.PROFILE: layouts.profile_content,
    urls.PERFORMANCE: layouts.performance_content,
    urls.INJURIES: layouts.injury_content,
    urls.TRANSFERS: layouts.transfer_content,
}
# Squad and transfer pages are parsed even when incomplete; other pages must be fully loaded.
_ALWAYS_PARSED_KINDS = (urls.SQUAD, urls.TRANSFERS)
# As Python objects, pages and their parsed content use several times the memory of the raw HTML.
_HTML_BATCH_BYTES = 1 << 20
# A Python worker buffers several Arrow batches at once, each up to 64 MB by default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Pickle executor-side code by value so executors do not need this package installed.
for _module in (markup, layouts, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def is_loaded(html: Column) -> Column:
    """Check whether a fetch returned the actual page rather than a bot challenge, an error or an empty response."""
    return coalesce(html.rlike(markup.class_pattern(layouts.LOADED_CLASS)), lit(False))


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, even if that fetch failed."""
    return first_per_group(fetches, ["url"], [desc(name) for name in FETCH_ORDER])


def page_index(pages: DataFrame) -> DataFrame:
    """Return one row per URL with its latest fetch, page kind, fetch count and load status."""
    fetch = struct(*FETCH_ORDER, is_loaded(col("html")).alias("loaded"))
    return (
        pages.select("url", "fetch_id", fetch.alias("fetch"))
        .groupBy("url")
        .agg(F.max("fetch").alias("latest"), count_distinct("fetch_id").alias("copies"))
        .withColumn("kind", urls.page_kind(col("url")))
        .select(
            "url",
            "latest.fetch_id",
            "latest.fetched_at",
            "kind",
            "copies",
            "latest.loaded",
        )
    )


def page_contents(
    pages: DataFrame, *kinds: str, keep_others: bool = False
) -> DataFrame:
    """Parse fetches of the given ``kinds``, replacing the HTML with a ``loaded`` flag and the raw ``content``.

    ``content`` follows ``layouts.CONTENT_TYPE``; fields for other page kinds are null. With ``keep_others``, all
    other fetches pass through unparsed. Deduplication is only partial: select the content you need, then apply
    ``current_pages``. If the log is partitioned by ``kind``, partitions that are not needed are pruned.
    """
    if "kind" in pages.columns and not keep_others:
        pages = pages.where(col("kind").isin(*kinds))
    fetches = pages.select(
        "url", *FETCH_ORDER, urls.page_kind(col("url")).alias("kind"), "html"
    )
    is_requested_kind = col("kind").isin(*kinds)
    if not keep_others:
        fetches = fetches.where(is_requested_kind)
    fetches = _use_all_cores(fetches).withColumn("loaded", is_loaded(col("html")))
    should_parse = is_requested_kind & (
        col("loaded") | col("kind").isin(*_ALWAYS_PARSED_KINDS)
    )
    fetches = fetches.withColumn("html", when(should_parse, make_valid_utf8("html")))
    schema = StructType(
        [
            *fetches.drop("html").schema,
            StructField("content", from_arrow_type(layouts.CONTENT_TYPE)),
        ]
    )
    return fetches.mapInArrow(_parse_content, schema)


@contextmanager
def small_page_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the parser's Arrow batches to a few megabytes, unless the session already sets a limit."""
    is_unset = spark.conf.get(_BATCH_SETTING, None) is None
    if is_unset:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_SETTING)


def _use_all_cores(fetches: DataFrame) -> DataFrame:
    """Repartition input that would underuse the cores. HTML compresses so well that small files are costly to parse."""
    num_cores = fetches.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not fetches.isStreaming and 2 * fetches.rdd.getNumPartitions() <= num_cores
    )
    return fetches.repartition(num_cores, "fetch_id") if needs_repartition else fetches


def _parse_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_newest_in_parts, batches)):
        content = [
            _PARSERS_BY_KIND[kind](markup.parse(html)) if html else None
            for kind, html in zip(batch["kind"].to_pylist(), batch["html"].to_pylist())
        ]
        yield batch.drop_columns("html").append_column(
            "content", pa.array(content, layouts.CONTENT_TYPE)
        )


def _newest_in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deduplicate a batch by URL and split it on row boundaries into chunks of about ``_HTML_BATCH_BYTES``.

    Only the latest fetch in the batch is kept, so a polled URL is parsed once per batch rather than once per fetch.
    """
    sorted_indices = pc.sort_indices(
        batch, [(name, "ascending") for name in FETCH_ORDER]
    )
    latest_index_by_url = dict(
        zip(batch["url"].take(sorted_indices).to_pylist(), sorted_indices.to_pylist())
    )
    row_indices = np.fromiter(latest_index_by_url.values(), np.int64)
    cumulative_bytes = (
        pc.binary_length(batch["html"])
        .fill_null(0)
        .to_numpy()[row_indices]
        .cumsum(dtype=np.int64)
    )
    return map(
        batch.take,
        np.split(
            row_indices,
            np.flatnonzero(np.diff(cumulative_bytes // _HTML_BATCH_BYTES)) + 1,
        ),
    )
