"""Independent DuckDB statements of several queries, kept as ``<query>.sql``
beside the jobs that compute them. The tests run each statement over the
same Parquet tables (registered as views under their names) and compare the
rows with the Spark job's."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
