"""Load the reference DuckDB SQL used to validate Spark query results.

A query's SQL is stored in ``<function name>.sql`` next to its module. A ``{{name}}`` placeholder
expands to the subquery in ``<name>.sql``, looked up in the same directory, then in ``operators``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERY_DIR = Path(__file__).parent / "operators"
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query``, or None for a nondeterministic one (no SQL file)."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        sibling_path = path.with_name(f"{placeholder[1]}.sql")
        return f"({_render_sql_template(sibling_path if sibling_path.exists() else _SUBQUERY_DIR / sibling_path.name)})"

    return _PLACEHOLDER.sub(render_subquery, path.read_text(encoding="utf-8"))
