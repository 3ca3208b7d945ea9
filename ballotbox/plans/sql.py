"""Reference SQL kept beside the jobs: each ``<name>.sql`` states, in plain SQL over
the raw tables, what the job of the same name returns. Shared decodings are
written once (``vote_events.sql``, ``tally_messages.sql``) and spliced in."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Shared decodings, spliced into other statements but not jobs of their own.
_FRAGMENTS = ("vote_events", "tally_messages", "current_tally", "loaded_rows")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{other}`` statement substituted."""
    text = _read(name)
    for other in re.findall(r"\{(\w+)\}", text):
        text = text.replace("{" + other + "}", reference_sql(other))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _FRAGMENTS)
