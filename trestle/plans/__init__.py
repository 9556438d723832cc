"""The jobs, grouped by workload: property-sale cleaning, daily series, loyalty.

Each workload package has ``jobs`` (functions from DataFrames to a DataFrame)
and ``queries`` (the same jobs run over a folder of raw tables). A ``.sql`` file
beside them states, in plain SQL over the raw tables, what a job returns; the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def _package(workload: str) -> str:
    return workload if "." in workload else f"trestle.plans.{workload}"


def sql_statement(workload: str, name: str) -> str:
    """The SQL statement of ``name`` kept beside the jobs of ``workload``.

    ``workload`` is a workload package under ``trestle.plans`` or a full
    package name such as ``trestle.streaming``.
    """
    return resources.files(_package(workload)).joinpath(f"{name}.sql").read_text()


def sql_statement_names(workload: str) -> list[str]:
    """Names of all SQL statements kept beside the ``workload`` package's jobs."""
    folder = resources.files(_package(workload))
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
