"""Independent SQL statements of what the queries return.

Each ``sql/<query>.sql`` file states one query's result in plain DuckDB SQL over
views named ``sessions``, ``leads``, ``vk_ads`` and ``ya_ads``, written in the
direct join-then-rank form rather than the plan shapes the Spark jobs use, so a
comparison checks the rewrites.  Queries whose result SQL cannot state (sketches,
models, streams) have no file.

A file may use another statement as a subquery by writing its name in double
braces, e.g. ``with mart as ({{last_paid_click}})``; the text of that file is put
in its place.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement in the ``sql`` folder."""
    raw = _raw()

    def expand(text: str) -> str:
        return _INCLUDE.sub(lambda m: expand(raw[m.group(1)]).strip().rstrip(";"), text)

    return {name: expand(text) for name, text in raw.items()}
