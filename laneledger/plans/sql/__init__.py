"""The reports stated a second time, in plain DuckDB SQL, for the tests to compare them with.

Each file holds one query, written for clarity rather than for scale. A line ``-- uses: a, b`` names
the other files that it reads as tables. DuckDB divides in floating point, so the queries cast a
quotient to ``DECIMAL(38,10)`` to shed the binary error before they round it.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Each query of this folder and of ``more_folders`` by name, as one complete statement."""
    folders = (Path(__file__).parent, *more_folders)
    texts = {
        file.stem: file.read_text("utf-8")
        for each in folders
        for file in each.glob("*.sql")
    }

    def needs(name: str) -> list[str]:
        """The queries that this one rests on, each after those that it needs, and then itself."""
        used = [
            each
            for line in _USES_PATTERN.findall(texts[name])
            for each in line.split(", ")
        ]
        return [needed for each in used for needed in needs(each)] + [name]

    def statement(name: str) -> str:
        parts = (f"{each} AS (\n{texts[each]})" for each in dict.fromkeys(needs(name)))
        return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"

    return {name: statement(name) for name in texts}
