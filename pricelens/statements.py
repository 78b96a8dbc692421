"""Reference implementations of the jobs in DuckDB SQL, used to validate results on small datasets.

The statements live in the ``sql`` directories next to the jobs and query views named after the input tables.
Use ``${name}`` to include another statement as a subquery and ``$$`` for a literal dollar sign.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("pricelens.plans", "pricelens.streaming")


def names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_files())


def render_statement(name: str) -> str:
    """Return the statement's SQL with its subquery placeholders expanded recursively."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery: f"(\n{render_statement(subquery)})"
            for subquery in template.get_identifiers()
        }
    )


def _files() -> dict[str, Traversable]:
    resources = (
        file
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file
        for file in resources
        if file.name.endswith(".sql")
    }
