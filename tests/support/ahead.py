"""Run queries concurrently, since a single query on small tables uses at most one core."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tests.support.tables import collect_rows


@contextmanager
def run_ahead(spark, data_dir, queries):
    """Yield a dict mapping each query to a future of its rows.

    Streaming queries run sequentially, since starting the first one is not thread-safe.
    """
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)

    def submit(query):
        pool = stream_pool if query.__name__.startswith("stream_") else batch_pool
        return pool.submit(lambda: collect_rows(query(spark, data_dir)))

    try:
        yield {query: submit(query) for query in queries}
    finally:
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)
