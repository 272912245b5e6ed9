"""Label expressions used by the ports merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a curated port label as a placeholder to be replaced
# by a web label when one exists (matched case-sensitively).
PLACEHOLDER_MARKERS = ("Collapsed", "No PORT")

CURATED_ONLY = "curated_only"
WEB_ONLY = "web_only"
PLACEHOLDER_REPLACED = "placeholder_replaced"
CURATED_KEPT = "curated_kept"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def compose_label(*parts: Column | str, sep: str = ", ") -> Column:
    """Non-NULL parts joined by ``sep``; all parts NULL gives ''."""
    return F.concat_ws(sep, *[_c(p) for p in parts])


def _is_placeholder(curated: Column, markers: Sequence[str]) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | curated.contains(m)
    return cond


def precedence_branch(curated: Column | str, web: Column | str, markers: Sequence[str] = PLACEHOLDER_MARKERS) -> Column:
    """Name of the first rule that applies when choosing between two labels."""
    cur, w = _c(curated), _c(web)
    return (
        F.when(w.isNull(), F.lit(CURATED_ONLY))
        .when(cur.isNull(), F.lit(WEB_ONLY))
        .when(_is_placeholder(cur, markers), F.lit(PLACEHOLDER_REPLACED))
        .otherwise(F.lit(CURATED_KEPT))
    )


def resolve_precedence(curated: Column | str, web: Column | str, markers: Sequence[str] = PLACEHOLDER_MARKERS) -> Column:
    """Curated label unless it is missing or a placeholder and a web label exists."""
    cur, w = _c(curated), _c(web)
    return (
        F.when(w.isNull(), cur)
        .when(cur.isNull(), w)
        .when(_is_placeholder(cur, markers), w)
        .otherwise(cur)
    )
