"""Small lookup tables (job states, site registry) joined onto large ones.

A lookup table is broadcast only after its size has been checked against a
bound; a larger one falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key

# Row bound under which a lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


# Checked sizes, keyed by plan and input files, so a lookup table used many
# times in one session is counted once (new files give a new key).
_checked: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if len(_checked) > 1024:
            _checked.clear()
        _checked[key] = small
    return F.broadcast(df) if small else df


def state_table(job_states: DataFrame) -> DataFrame:
    """Job states keyed by normalised name: state_key, ordinal, phase, is_final, is_error."""
    return bounded_broadcast(
        job_states.select(
            norm_key("state").alias("state_key"),
            F.col("ordinal").alias("state_ordinal"),
            F.col("phase").alias("state_phase"),
            F.col("is_final").alias("state_is_final"),
            F.col("is_error").alias("state_is_error"),
        )
    )


def with_state(df: DataFrame, status_col: str, job_states: DataFrame) -> DataFrame:
    """Attach state_ordinal, state_phase, state_is_final, state_is_error for ``status_col``.

    The status is matched trimmed and upper-cased; unknown statuses get nulls.
    """
    states = state_table(job_states)
    return df.join(states, norm_key(F.col(status_col)) == states.state_key, "left").drop("state_key")


def site_table(grid_sites: DataFrame, *cols: str) -> DataFrame:
    """Site registry keyed by ``site_key`` (normalised name) with the requested columns."""
    return bounded_broadcast(
        grid_sites.select(norm_key("site").alias("site_key"), *[F.col(c).alias(f"site_{c}") for c in cols])
    )
