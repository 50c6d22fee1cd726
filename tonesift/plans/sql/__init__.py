"""DuckDB SQL reference implementations that let tests verify the named queries independently.

Each file holds one SELECT. A ``-- uses: a, b`` line declares its dependencies on views in ``shared/``.
For a dotted name such as ``topic.texts``, only the last component is used as the view name, so that
one definition of the model can be applied to different text sources.
"""

import re
from pathlib import Path

from tonesift.functions.text import VIETNAMESE_LETTERS

SQL_FOLDER = Path(__file__).parent

_WHITESPACE_CHARS = r"\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Matches one hex-encoded UTF-8 sequence, or its longest well-formed prefix.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?|E0(?:[AB].(?:[89AB].)?)?|ED(?:[89].(?:[89AB].)?)?|E.(?:[89AB].){0,2}"
    "|F0(?:[9AB].(?:[89AB].){0,2})?|F[1-3](?:[89AB].){0,3}|F4(?:8.(?:[89AB].){0,2})?|.."
)

# SQL files call these macros as $name(column); the column replaces the @ placeholder.
_SQL_MACROS = {
    "strip": rf"regexp_replace(@, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')",
    "clean": f"regexp_replace(@, '[^a-zA-Z{_WHITESPACE_CHARS}{VIETNAMESE_LETTERS}]', '', 'g')",
    "words": f"regexp_extract_all(@, '[^{_WHITESPACE_CHARS}]+')",
    "utf8": (
        f"coalesce(try(decode(@)), array_to_string(list_transform(regexp_extract_all(hex(@), '{_UTF8_SEQUENCE_PATTERN}'), "
        "lambda part: coalesce(try(decode(unhex(part))), chr(65533))), ''))"
    ),
}


def list_sql_queries(folder: Path = SQL_FOLDER) -> list[str]:
    """Return the sorted names of the queries that have a SQL file in ``folder``."""
    return sorted(path.stem for path in folder.glob("*.sql"))


def render_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Render query ``name`` as one self-contained statement that reads views named after the input tables."""
    views: dict[str, str] = {}

    def load_sql(path: Path) -> str:
        body = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", body, re.MULTILINE):
            for dependency in dependencies.split(", "):
                view = dependency.rpartition(".")[2]
                if view not in views:
                    views[view] = load_sql(SQL_FOLDER / "shared" / f"{dependency}.sql")
        return re.sub(
            r"\$(\w+)\((\w+)\)",
            lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
            body,
        )

    views["result"] = load_sql(folder / f"{name}.sql")
    ctes = ",\n".join(f"{view} AS (\n{body})" for view, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM result"
