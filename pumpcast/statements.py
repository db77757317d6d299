"""Load the reference `.sql` files stored alongside the jobs.

Each file defines a job's expected output in DuckDB SQL, over views named after the input tables.
The files are executable documentation: the tests compare every job with its SQL statement.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


class _SqlTemplate(Template):
    delimiter = "@"


def load_statement(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `@{other}` with the SQL in `other.sql`."""
    (path,) = PACKAGE_DIR.rglob(f"{name}.sql")
    template = _SqlTemplate(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: load_statement(dependency)
            for dependency in template.get_identifiers()
        }
    )
