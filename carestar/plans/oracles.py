"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file beside the job code computes the report directly over
the source tables registered as views under their own names. A file may pull
in another with ``{other_name}``. The test suite runs these in DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(__file__)
_INCLUDE = re.compile(r"\{([a-z0-9_]+)\}")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")
