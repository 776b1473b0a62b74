"""Access to the SQL files that state what some jobs return, kept beside each job's code."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def sql_names(package: str) -> list[str]:
    """Names of all ``.sql`` files in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
