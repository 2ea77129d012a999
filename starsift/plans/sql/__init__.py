"""What each job returns, stated again in plain DuckDB SQL so that tests can compare the two.

The statements favour clarity over speed, and expect the input tables as views. A file may begin with a line
such as ``-- uses: a, b``, naming other files whose results it reads as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """The self-contained statement of the file ``<name>.sql``."""
    bodies: dict[str, str] = {}

    def include(part: str) -> None:
        body = (files(__name__) / f"{part}.sql").read_text(encoding="utf-8")
        if body.startswith(_USES_DIRECTIVE):
            heading, body = body.split("\n", 1)
            for used in heading.removeprefix(_USES_DIRECTIVE).split(","):
                include(used.strip())
        bodies.setdefault(part, body)

    include(name)
    steps = ",\n".join(
        f"{part} AS MATERIALIZED (\n{body})" for part, body in bodies.items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
