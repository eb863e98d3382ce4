"""Reference SQL, in DuckDB's dialect, that defines the expected output of the jobs with the same names.

The queries favour clarity over scalability and share no logic with the jobs. The macro ``$name`` expands to
the contents of ``shared/name.sql``; ``$name(argument)`` also substitutes the argument for ``{}``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_MACRO_PATTERN = re.compile(
    r"\$(?P<name>[a-z_]+)(?:\((?P<argument>(?:[^()]|\([^()]*\))*)\))?"
)


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries, keyed by job name. They read each input table as a same-named view."""
    return {
        file.stem: expand_macros(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_macros(sql: str) -> str:
    """Recursively expand the shared macros used in ``sql``."""

    def expand_match(match: re.Match) -> str:
        template = (
            (_SQL_DIR / "shared" / f"{match['name']}.sql").read_text("utf-8").strip()
        )
        return expand_macros(template.replace("{}", match["argument"] or ""))

    return _MACRO_PATTERN.sub(expand_match, sql)
