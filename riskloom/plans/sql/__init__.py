"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

``<name>.sql`` reads the source tables as views. It may also read the result of another file by that file's
name; ``statement`` then puts the other file in front as a common table expression.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def available() -> dict[str, str]:
    """The text of each SQL file by name."""
    found = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in found
    }


def steps(name: str) -> list[str]:
    """The files that ``name`` builds on, each after those it reads, and ``name`` last."""
    read = [
        other
        for other in re.findall(r"(?:FROM|JOIN) (\w+)", available()[name])
        if other in available()
    ]
    return list(
        dict.fromkeys([step for other in read for step in steps(other)] + [name])
    )


def build_statement(name: str) -> str:
    """One self-contained statement for ``name``."""
    named = ",\n".join(f"{step} AS (\n{available()[step]})" for step in steps(name))
    return f"WITH {named}\nSELECT * FROM {name}"
