"""Column expressions shared by the models: zero fill, results, points, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN, DRAW, LOSS = "WIN", "DRAW", "LOSS"
HOME_TEAM, AWAY_TEAM = "HOME_TEAM", "AWAY_TEAM"


def zero_fill(col: str | Column) -> Column:
    """NULL becomes 0, the type is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def is_finished(status: str | Column = "status") -> Column:
    """True exactly for the text FINISHED; NULL gives false."""
    c = F.col(status) if isinstance(status, str) else status
    return c.eqNullSafe(F.lit("FINISHED"))


def winner_name(winner: str = "winner", home_name: str = "home_team_name",
                away_name: str = "away_team_name") -> Column:
    """The winning side's name, the text DRAW, or NULL for anything else."""
    w = F.col(winner)
    return (F.when(w == HOME_TEAM, F.col(home_name))
            .when(w == AWAY_TEAM, F.col(away_name))
            .when(w == DRAW, F.lit(DRAW)))


def side_result(winner: Column, own_side: str, other_side: str) -> Column:
    """WIN, LOSS or DRAW from the winner field alone; NULL otherwise."""
    return (F.when(winner == own_side, F.lit(WIN))
            .when(winner == other_side, F.lit(LOSS))
            .when(winner == DRAW, F.lit(DRAW)))


def points_for(result: Column) -> Column:
    """3 for a win, 1 for a draw, 0 otherwise (NULL included)."""
    return F.when(result == WIN, F.lit(3)).when(result == DRAW, F.lit(1)).otherwise(F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2,
                  precision: int = 12) -> Column:
    """numerator / denominator rounded half away from zero, as an exact decimal.

    Integer arithmetic only, so no intermediate rounding can push a value
    across a half: q = floor((2*10^p*|n| + d) / (2d)), with the sign restored.
    NULL when the denominator is 0 or NULL.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    x = F.abs(n) * F.lit(2 * scale) + d
    y = d * F.lit(2)
    q = ((x - x % y) / y).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast(f"decimal({precision + 8},0)") / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d > 0, value)


def count_where(condition: Column) -> Column:
    """Number of rows where the condition is true, as BIGINT."""
    return F.count_if(condition).cast("long")


def wall_clock_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, with no time-zone conversion."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
