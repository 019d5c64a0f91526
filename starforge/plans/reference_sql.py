"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<name>.sql`` beside the job modules (in ``plans`` and ``sources``)
computes one result over views named like the input tables. A file whose first line is ``-- uses: a, b`` may read the
results of other files ``a`` and ``b`` as relations; they are prepended as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = [_PACKAGE / "plans", _PACKAGE / "sources"]


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no reference SQL named {name}")


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def _ctes(name: str, seen: dict[str, str]) -> None:
    text = _file(name).read_text()
    for dep in _uses(text):
        if dep not in seen:
            _ctes(dep, seen)
    if name not in seen:
        seen[name] = reference_sql(name)


def reference_sql(name: str) -> str:
    """The full SQL of ``name``, with the results it uses inlined."""
    text = _file(name).read_text()
    deps: dict[str, str] = {}
    for dep in _uses(text):
        _ctes(dep, deps)
    body = _body(text)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql}\n)" for d, sql in deps.items())
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
