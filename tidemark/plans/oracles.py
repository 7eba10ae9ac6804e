"""DuckDB SQL stating the expected result of each job that plain SQL can state.

Each ``sql/<name>.sql`` file is DuckDB SQL over the input tables registered as
views under their own names; ``{other}`` in it stands for the SQL of another file.
The test suite compares every job with its file.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    folder = files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    text = files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"\n{sql(m[1])}\n", text)
