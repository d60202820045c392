"""Discover the named jobs of ``retail_lens.plans`` and the reference SQL kept beside them."""

from __future__ import annotations

import importlib

MODULES = ["dashboard", "orders", "lines", "customers", "baskets", "uploads", "trusted", "insights", "sales_files", "report", "arrivals"]

#: Jobs that replay history through the loader and streams: slower, tested separately.
ARRIVAL_JOBS = {"incremental_line_load", "streaming_hourly_revenue", "streaming_monthly_kpis",
                "streaming_dedupe_lines", "streaming_new_customers", "streaming_refund_check"}


def jobs_with_sql() -> dict[str, tuple]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"retail_lens.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                fn = getattr(module, job, None)
                if callable(fn):
                    found[job] = (fn, getattr(module, attr))
    return found
