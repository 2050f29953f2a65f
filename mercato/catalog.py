"""Catalog of the named jobs: name -> callable of (spark, source_dir).

Used by the command line (``python -m mercato``) and by the tests.  A job is a
public function of a jobs module whose first parameters are ``spark`` and
``source_dir``, the only ones it needs.  A job whose result is fully defined by
SQL over the raw tables has that SQL beside it, in the constant ``<NAME>_SQL``.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import Parameter, getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import (activity, business, complaints, delivery, finance, ingest, mart, model, monitoring, operations, orders,
                           quality, reports, segments)
from mercato.streaming import daily_totals, order_facts, risk_queue

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (business, segments, activity, orders, mart, quality, ingest, model, monitoring, operations, delivery, complaints, finance,
           reports, daily_totals, order_facts, risk_queue)


def _is_job(function: object) -> bool:
    if not isfunction(function) or function.__name__.startswith("_"):
        return False
    parameters = list(signature(function).parameters.values())
    needed = [p.name for p in parameters if p.default is Parameter.empty]
    return needed == ["spark", "source_dir"] and signature(function).return_annotation == "DataFrame"


JOBS: dict[str, Job] = {name: job for module in MODULES for name, job in getmembers(module, _is_job)
                        if job.__module__ == module.__name__}

REFERENCE_SQL: dict[str, str] = {name: getattr(module, f"{name.upper()}_SQL") for module in MODULES for name in JOBS
                                 if hasattr(module, f"{name.upper()}_SQL")}

# Reference SQL that reads the Parquet files directly (to see the source row
# order) and needs the DuckDB variable ``source_dir`` set to the input folder.
SQL_NEEDS_SOURCE_DIR = frozenset({"mart_dim_customers", "mart_dim_sellers"})
