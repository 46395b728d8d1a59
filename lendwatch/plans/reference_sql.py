"""DuckDB statements of what some jobs return, used to test the Spark plans.

Each ``sql/<name>.sql`` states the result of the job of the same name over views named after
the input tables; ``{evaluated_rows}`` stands for the shared matured-prediction subquery.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("evaluated_rows",)


def _read(name: str) -> str:
    return resources.files("lendwatch.plans").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    shared = {n: _read(n).rstrip().rstrip(";") for n in SHARED}
    out = {}
    for entry in sorted(resources.files("lendwatch.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        name = entry.name[: -len(".sql")]
        if not entry.name.endswith(".sql") or name in SHARED:
            continue
        text = entry.read_text(encoding="utf-8")
        for key, body in shared.items():
            text = text.replace("{" + key + "}", "\n".join(line for line in body.splitlines() if not line.startswith("--")))
        out[name] = text
    return out
