"""Sort order that ranks the versions of one sale, latest first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailygrid.schemas import TIEBREAK_COLUMNS, VERSION_COLUMN


def latest_first(
    version: str = VERSION_COLUMN, tiebreak: Sequence[str] = TIEBREAK_COLUMNS
) -> list[Column]:
    """Greatest version first, NULL versions last; ties go to the greatest tiebreak value.

    NULL sorts lowest in every column, so a version with a known ingestion time
    always beats one without, and a known quantity beats a NULL one.
    """
    return [F.col(c).desc_nulls_last() for c in (version, *tiebreak)]
