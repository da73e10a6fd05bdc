"""Independent reference implementations of the jobs, in DuckDB SQL over views of the input tables.

Tests compare each job with its reference query. `${name}` expands to the query in `name.sql`.
"""

import re
from importlib.resources import files


def expand_subqueries(query: str) -> str:
    """Replace each `${name}` placeholder with the contents of `name.sql` as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", query)


def load_sql(name: str) -> str:
    """Load `name.sql` and recursively expand its placeholders."""
    return expand_subqueries(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )
