"""Team ratings from final scores: regularised least squares per season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The solution's distance from the exact one, in points.
TOLERANCE = 1e-8


def solve_ratings(home: np.ndarray, away: np.ndarray, at_home: np.ndarray, games: np.ndarray, margin: np.ndarray, n_teams: int, penalty: float) -> np.ndarray:
    """Ratings of teams 0 to ``n_teams`` - 1 and the home advantage (last) that fit the summed margins best.

    Each entry sums the ``games`` of one pairing, with the home side's total ``margin``;
    ``at_home`` is 0 on neutral ground.  The normal equations are solved by conjugate
    gradients, which need only the pairings, not a matrix of all teams.  No eigenvalue
    is below ``penalty``, so the residual bounds the error.
    """

    def spread(values: np.ndarray) -> np.ndarray:
        """Sum the pairings' values over the unknowns they depend on."""
        out = np.bincount(home, values, n_teams + 1) - np.bincount(away, values, n_teams + 1)
        out[-1] += (at_home * values).sum()
        return out

    def equations(x: np.ndarray) -> np.ndarray:
        return spread(games * (x[home] - x[away] + at_home * x[-1])) + penalty * x

    weight = np.bincount(home, games * (home != away), n_teams + 1) + np.bincount(away, games * (home != away), n_teams + 1) + penalty
    weight[-1] += (games * at_home**2).sum()
    found = np.zeros(n_teams + 1)
    residual = spread(margin)
    scaled = residual / weight
    direction, fit = scaled, residual @ scaled
    for _ in range(20 * (n_teams + 1)):
        if np.linalg.norm(residual) <= TOLERANCE * penalty:
            break
        ahead = equations(direction)
        step = fit / (direction @ ahead)
        found = found + step * direction
        residual = residual - step * ahead
        scaled = residual / weight
        direction, fit = scaled + residual @ scaled / fit * direction, residual @ scaled
    return found


def power_ratings(games: DataFrame, before_week: int | None = None, penalty: float = 1.0) -> DataFrame:
    """Per season and team: rating in points adjusted for opponents, and the season's home advantage.

    Only games with both scores count, with ``before_week`` only those of earlier weeks.
    Games are summed per pairing before they meet, so one task gets a season's
    pairings, not its games.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    played = games.where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL")
    if before_week is not None:
        played = played.where(F.col("week") < before_week)
    at_home = F.when(F.col("location") == "Neutral", 0.0).otherwise(1.0)
    pairings = played.groupBy("season", "home_team", "away_team", at_home.alias("at_home")).agg(
        F.count("*").cast("double").alias("games"), F.sum(F.col("home_score") - F.col("away_score")).cast("double").alias("margin"))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        codes, teams = pd.factorize(pd.concat([season["home_team"], season["away_team"]]), sort=True)
        home, away = codes[: len(season)], codes[len(season) :]
        n = season["games"].to_numpy()
        solved = solve_ratings(home, away, season["at_home"].to_numpy(), n, season["margin"].to_numpy(), len(teams), penalty)
        counted = np.bincount(home, n, len(teams)) + np.bincount(away, n * (home != away), len(teams))
        return pd.DataFrame({"season": season["season"].iloc[0], "team": teams, "games": counted.astype(np.int64), "rating": solved[:-1], "home_advantage": solved[-1]})

    return pairings.groupBy("season").applyInPandas(rate, "season int, team string, games long, rating double, home_advantage double")
