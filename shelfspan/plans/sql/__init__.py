"""DuckDB SQL reference implementations of the named queries, used to validate the Spark code.

The statements favour clarity over performance. In a SQL file, `$name` expands to the statement in
`name.sql`. Some statements read a relation, such as `panel`, that the caller must define.
"""

from importlib import resources
from string import Template


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its `$name` placeholders into subqueries."""
    template = Template(
        (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )
