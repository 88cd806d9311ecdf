"""String cleaning expressions, all JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def title_case_runs(c) -> Column:
    """Title-case each run of letters: first letter upper, the rest lower.

    ``cold_room_a`` gives ``Cold_Room_A`` and ``loading DOCK`` gives
    ``Loading Dock``: non-letters (blanks, ``_``, digits) separate runs and are
    kept as they are.  Spark's ``initcap`` alone only splits on blanks, so the
    text is split into letter and non-letter runs, each run is capitalized and
    the runs are joined back.
    """
    c = as_col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def clean_location(c) -> Column:
    """Trim blanks, then title-case per run of letters."""
    return title_case_runs(F.trim(as_col(c)))


def clean_status(c) -> Column:
    """Trim blanks and lower-case."""
    return F.lower(F.trim(as_col(c)))


def standardize_name(name: str) -> str:
    """Lower-case a column name; blanks and hyphens become underscores."""
    out = name.strip().lower()
    for ch in (" ", "-"):
        out = out.replace(ch, "_")
    return out
