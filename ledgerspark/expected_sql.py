"""Reference SQL for the jobs, for DuckDB over the raw extracts registered as views.

Each ``ledgerspark/sql/<job>.sql`` states, with the job's default parameters,
what the job returns, written independently of the Spark plans: interval
joins instead of day expansion, and a recursive day-by-day roll-forward
instead of running sums. Shared definitions (the stored detail tables,
turnover, balances, the Form 101 lines) live in ``*_prelude.sql`` and
``stored_tables.sql``. A job file starts with directives:

``-- uses: a b``       preludes to include, in order
``-- alias: x=y``      define CTE ``x`` as ``SELECT * FROM y`` (before the preludes that need it)
``-- before: x AS (…)``  on one or more lines, a CTE that the preludes read in place of an extract
``-- period: f t``     the Form 101 period(s); ``-- series: f t, f t`` for several
"""

from __future__ import annotations

import re
from importlib import resources

PRELUDES = {"stored_tables", "turnover_prelude", "balances_prelude", "form_101_prelude"}


def _text(name: str) -> str:
    return resources.files("ledgerspark").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str, body: str | None = None) -> str:
    """The complete DuckDB statement for job ``name``, or for the statement ``body`` over the shared preludes."""
    body = _text(name) if body is None else body
    uses: list[str] = []
    aliases: list[tuple[str, str]] = []
    periods: list[tuple[str, str]] = []
    for line in body.splitlines():
        m = re.match(r"--\s*(uses|alias|period|series):\s*(.*)$", line.strip())
        if not m:
            continue
        kind, arg = m.groups()
        if kind == "uses":
            uses = arg.split()
        elif kind == "alias":
            aliases += [tuple(a.split("=")) for a in arg.split()]
        else:
            periods += [tuple(p.split()) for p in arg.split(",")]
    ctes: list[str] = []
    before = " ".join(re.findall(r"(?m)^-- before:(.*)$", body)).strip()
    if before:
        ctes.append(before)
    if periods:
        rows = ", ".join(f"(DATE '{f}', DATE '{t}')" for f, t in periods)
        ctes.append(f"f_period AS (SELECT * FROM (VALUES {rows}) v(f, t))")
    for prelude in uses:
        if prelude == "balances_prelude":
            ctes += [f"{a} AS (SELECT * FROM {b})" for a, b in aliases]
        ctes.append(_strip_comments(_text(prelude)))
    main = _strip_comments(body)
    if not ctes and not re.match(r"(?is)^select\b", main):
        return "WITH " + main
    if not ctes:
        return main
    head = "WITH RECURSIVE " + ",\n".join(ctes)
    if re.match(r"(?is)^select\b", main):
        return head + "\n" + main
    return head + ",\n" + main


def job_names() -> list[str]:
    names = []
    for entry in resources.files("ledgerspark").joinpath("sql").iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and stem not in PRELUDES:
            names.append(stem)
    return sorted(names)


def reference_sql() -> dict[str, str]:
    """{job name: DuckDB statement} for every job with reference SQL."""
    return {name: compose(name) for name in job_names()}
