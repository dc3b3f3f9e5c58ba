"""DuckDB SQL stating what a job returns, for testing the Spark jobs against.

Each ``sql/<job>.sql`` file is an independent, brute-force statement of one
job's result over the same tables registered as views under their names
(``card_txns``, ``model_scores``, ``landing_lines``).
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files("txnguard.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("txnguard.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
