"""Checks of the model's declarations against the stored tables.

Declarations are configuration rows (columns settings, measures,
relationships).  Each is checked on its own: names must exist (compared
regardless of case and surrounding white space), a name may be declared only
once per kind, and measures may not reference each other in a cycle.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from starmetrics.operators.measures import (
    MeasureError,
    fact_columns,
    find_cycles,
    normalize,
    parse_measure,
    references,
)


@dataclass(frozen=True)
class Finding:
    kind: str  # table, column, measure or relationship
    name: str
    issue: str | None  # None when the declaration is fine
    count: int = 0


def _has(schemas: dict[str, list[str]], table: str | None, column: str | None = None) -> bool:
    if table is None:
        return False
    cols = next((c for t, c in schemas.items() if normalize(t) == normalize(table)), None)
    if cols is None:
        return False
    return column is None or any(normalize(c) == normalize(column) for c in cols)


def measures_in_order(declarations: dict) -> list[dict]:
    return sorted(declarations.get("model_measures", []), key=lambda r: (r.get("ordinal") is None, r.get("ordinal") or 0))


def check_tables(declarations: dict, schemas: dict[str, list[str]]) -> list[Finding]:
    """One finding per declared table: it must be stored, and be declared once."""
    out, seen = [], set()
    for r in declarations.get("model_tables", []):
        key = normalize(r["stored_name"] or "")
        issue = "duplicate_name" if key in seen else None if _has(schemas, r["stored_name"]) else "unknown_name"
        seen.add(key)
        out.append(Finding("table", r["stored_name"], issue, {"duplicate_name": 2, "unknown_name": 1}.get(issue, 0)))
    return out


def sound_declarations(declarations: dict, schemas: dict[str, list[str]], fact: str) -> dict[str, list[dict]]:
    """The rows without a fault, by kind and in order."""
    rows = [*declarations.get("model_columns", []), *measures_in_order(declarations), *declarations.get("model_relationships", [])]
    sound = defaultdict(list)
    for row, finding in zip(rows, check_declarations(declarations, schemas, fact), strict=True):
        if finding.issue is None:
            sound[finding.kind].append(row)
    return sound


def check_declarations(declarations: dict, schemas: dict[str, list[str]], fact: str) -> list[Finding]:
    """One finding per declaration row, in declaration order within each kind."""
    out: list[Finding] = []

    seen: set = set()
    for r in declarations.get("model_columns", []):
        name = f"{r['table_name']}.{r['column_name']}"
        key = (normalize(r["table_name"]), normalize(r["column_name"]))
        missing = 0 if _has(schemas, r["table_name"], r["column_name"]) else 1
        if r.get("sort_by_column") and not _has(schemas, r["table_name"], r["sort_by_column"]):
            missing += 1
        issue = "unknown_name" if missing else ("duplicate_name" if key in seen else None)
        seen.add(key)
        out.append(Finding("column", name, issue, missing or (2 if issue else 0)))

    rows = measures_in_order(declarations)
    names = {normalize(r["measure_name"]) for r in rows}
    parsed = {}
    for r in rows:
        try:
            parsed[normalize(r["measure_name"])] = parse_measure(r["expression"])
        except MeasureError:
            parsed[normalize(r["measure_name"])] = None
    cycles = find_cycles({k: v for k, v in parsed.items() if v is not None})
    seen = set()
    for r in rows:
        key = normalize(r["measure_name"])
        node = parsed.get(key)
        if node is None:
            missing = 1
        else:
            missing = sum(1 for ref in references(node) if normalize(ref) not in names)
            missing += sum(1 for c in fact_columns(node) if not _has(schemas, fact, c))
        if r.get("home_table") and not _has(schemas, r["home_table"]):
            missing += 1
        if missing:
            issue, count = "unknown_name", missing
        elif key in seen:
            issue, count = "duplicate_name", 2
        elif key in cycles:
            issue, count = "cycle", 1
        else:
            issue, count = None, 0
        seen.add(key)
        out.append(Finding("measure", r["measure_name"], issue, count))

    seen = set()
    for r in declarations.get("model_relationships", []):
        name = f"{r['from_table']}.{r['from_column']}"
        key = (normalize(r["from_table"]), normalize(r["from_column"]))
        missing = (0 if _has(schemas, r["from_table"], r["from_column"]) else 1) + (
            0 if _has(schemas, r["to_table"], r["to_column"]) else 1
        )
        issue = "unknown_name" if missing else ("duplicate_name" if key in seen else None)
        seen.add(key)
        out.append(Finding("relationship", name, issue, missing or (2 if issue else 0)))
    return out
