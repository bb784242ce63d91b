"""Tests for per-task memory usage when parsing batches of synthetic pages."""

import tracemalloc
from datetime import datetime

import pyarrow as pa

from pitchledger.functions import urls
from pitchledger.operators import pages
from pitchledger.plans.ingest import Crawl, scrape_records
from tests.support.tables import write_tables


def parse_batch(kinds, num_pages=1_500):
    """Parse 30 MB of pages and return the content by fetch ID and the peak memory in bytes.

    The last fetch has the same URL as the first and supersedes it.
    """
    html_template = '<table class="items"><tbody><tr><td class="rechts hauptlink">{} mil €</td></tr></tbody></table>'
    batch = pa.record_batch(
        {
            "url": [
                f"https://b.example/{fetch_id % (num_pages - 1)}"
                for fetch_id in range(num_pages)
            ],
            "fetched_at": [0] * num_pages,
            "fetch_id": list(range(num_pages)),
            "kind": [kinds[fetch_id % len(kinds)] for fetch_id in range(num_pages)],
            "html": [
                None if fetch_id == 7 else html_template.format(fetch_id) + " " * 20_000
                for fetch_id in range(num_pages)
            ],
        }
    )
    tracemalloc.start()
    try:
        parsed_batches = list(pages._parse_content(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    rows = pa.Table.from_batches(parsed_batches).sort_by("fetch_id").to_pylist()
    assert [row["fetch_id"] for row in rows] == list(range(1, num_pages))
    return {row["fetch_id"]: row["content"] for row in rows}, peak_bytes


def test_parsing_squad_pages_uses_bounded_memory():
    contents, peak_bytes = parse_batch([urls.SQUAD])
    assert contents.pop(7) is None
    assert all(
        content["squad_rows"][0]["value_text"] == f"{fetch_id} mil €"
        for fetch_id, content in contents.items()
    )
    assert peak_bytes < 8 << 20


def test_parsing_mixed_page_kinds_uses_bounded_memory():
    kinds = list(urls.KINDS)
    contents, peak_bytes = parse_batch(kinds)
    assert contents.pop(7) is None
    for fetch_id, content in contents.items():
        assert (content["squad_rows"] is not None) == (
            kinds[fetch_id % len(kinds)] == urls.SQUAD
        )
    assert peak_bytes < 8 << 20


def test_scrape_limits_arrow_batch_size_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    original_fn = pages._newest_in_parts
    parsed_count = spark.sparkContext.accumulator(0)

    def enforce_batch_limit(batch):
        if batch.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        parsed_count.add(len(batch))
        return original_fn(batch)

    monkeypatch.setattr(pages, "_newest_in_parts", enforce_batch_limit)
    monkeypatch.setattr(pages, "_use_all_cores", lambda df: df)
    page = {"fetched_at": datetime(2026, 3, 2), "html": " " * 100_000}
    fetches = [
        {**page, "fetch_id": i, "url": f"https://b.example/club/startseite/verein/{i}"}
        for i in range(200)
    ]
    data_dir = write_tables(tmp_path, stored_pages=fetches)
    original_max_bytes = spark.conf.get(
        "spark.sql.execution.arrow.maxBytesPerBatch", None
    )
    scrape_records(
        spark,
        Crawl(
            f"{data_dir}/stored_pages.parquet",
            f"{data_dir}/target_clubs.parquet",
            f"{data_dir}/backup",
        ),
    )
    assert parsed_count.value == 200
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
        == original_max_bytes
    )
