"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from farebox.plans import (analytics, anomalies, changes, corrections, customers, dispatch, ingest, quality,
                           reports, run_all, summaries, versions, views)
from farebox.streaming import jobs as streams

_MODULES = (reports, views, summaries, anomalies, quality, changes, corrections, versions, customers, dispatch,
            ingest, analytics)
_EXTRA = {"run_all_reports": run_all.run_all_reports}
_NOT_JOBS = {"publish_views"}
_STREAMS = ("stream_ticket_changes", "stream_daily_revenue", "stream_change_counts_by_hour",
            "stream_price_change_alerts", "stream_ticket_audit", "stream_price_guard_notices")


def catalog() -> dict[str, Callable]:
    """Job name -> function of (spark, data_folder, **options)."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and name not in _NOT_JOBS and \
                    getattr(fn, "__module__", "") == module.__name__ and _takes_source(fn):
                found[name] = fn
    found.update(_EXTRA)
    for name in _STREAMS:
        found[name] = getattr(streams, name)
    return dict(sorted(found.items()))


def _takes_source(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return bool(code) and code.co_argcount >= 2 and code.co_varnames[:2] == ("source", "base_dir")
