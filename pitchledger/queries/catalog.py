"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect

from pitchledger.queries import (
    metrics,
    pages,
    records,
    reports,
    streams,
    valuation,
    warehouse,
)

QUERIES = {
    name: function
    for module in (pages, records, warehouse, metrics, reports, valuation, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
