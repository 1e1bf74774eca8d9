"""Reference DuckDB statements that produce each query's expected result for the tests.

A statement reads the raw tables by name. A first line such as ``-- uses: a, b`` declares
dependencies on a.sql and b.sql, whose results are then available as CTEs.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses: "


def names() -> set[str]:
    files = resources.files(__package__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build the named statement, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__package__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(", ")
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
