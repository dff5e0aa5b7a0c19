"""DuckDB SQL stating the result of the jobs that plain SQL can express.

Each statement lives in a ``.sql`` file beside the operator module it checks.
Statements read the input tables as views named after them; those that read the
view ``contests`` get the cleaning statement prepended as a common table
expression. Tests run both sides on the same folder and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"

# Derived views some statements read, each defined by the statement of its own job.
VIEWS = {"contests": "clean_results", "latest": "latest_team_profiles", "draw": "clean_draw"}

# The derived views each statement reads.
READS = {
    "match_outcomes": ["contests"],
    "contest_appearances": ["contests"],
    "group_standings": ["contests"],
    "pair_snapshot": ["contests"],
    "attach_zone_strength": ["contests"],
    "forecast_log_loss": ["contests"],
    "attach_rank": ["contests", "latest"],
    "attach_squad_value": ["contests", "latest"],
    "rank_candidates": ["latest"],
    "team_form": ["contests"],
    "attack_defense": ["contests"],
    "head_to_head": ["contests"],
    "finals_experience": ["contests"],
    "team_name_gaps": ["contests", "latest", "draw"],
}


def statement(name: str) -> str:
    """The SQL of one job, self-contained: the views it reads are prepended as common table expressions."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    views = READS.get(name, [])
    if not views:
        return body
    lines = [line for line in body.splitlines() if not line.startswith("--")]
    rest = "\n".join(lines).lstrip()
    if rest.upper().startswith("WITH "):
        rest = "," + rest[4:]
    ctes = ",\n".join(f"{v} AS (\n{(SQL_DIR / (VIEWS[v] + '.sql')).read_text()}\n)" for v in views)
    return f"WITH {ctes}\n{rest}"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
