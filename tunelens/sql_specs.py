"""Reference SQL that specifies the expected query results, in DuckDB's dialect.

Each spec is a ``.sql`` file next to the code it describes, and the tests check that code against
it. Specs favour clarity over speed. ``${name}`` in a file expands to the contents of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec exists for the named result."""
    return name in _find_spec_files()


def load_sql_spec(name: str) -> str:
    """Return the fully expanded SQL, ready to run against views named after the input tables."""
    template = Template(_find_spec_files()[name].read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {ref: load_sql_spec(ref) for ref in template.get_identifiers()}
    )
