"""Expected job results, defined independently as DuckDB SQL over the input tables.

The reference queries live in the ``sql`` directory next to each job and favour readability over
performance. Tests compare each job's output against them.
"""

import re
from pathlib import Path

_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


def load_expected_sql(*extra_roots: Path) -> dict[str, str]:
    """Return all queries by name, expanding each ``{{other}}`` reference into a subquery.

    ``extra_roots`` are additional directories to search for job packages.
    """
    roots = [Path(__file__).parent, *extra_roots]
    files = [file for root in roots for file in root.glob("*/sql/*.sql")]
    templates = {file.stem: file.read_text("utf-8") for file in files}

    def expand_query(name: str) -> str:
        return _SUBQUERY.sub(
            lambda match: f"(\n{expand_query(match[1])})", templates[name]
        )

    return {name: expand_query(name) for name in templates}
