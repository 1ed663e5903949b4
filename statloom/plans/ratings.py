"""Strength of teams by scoring margin, corrected for their opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.relational import best_per_key
from statloom.plans.ingest import game_order
from statloom.sources.tables import read_table

MEAN_RATING = 100.0
RATINGS_DDL = "season int, team_id string, games bigint, margin double, rating double"


def linked_groups(met: np.ndarray) -> np.ndarray:
    """For each team the smallest index of a team that games link it to, directly or through others."""
    group = np.arange(len(met))
    while True:
        least = np.minimum(group, np.where(met > 0, group[None, :], len(met)).min(axis=1, initial=len(met)))
        if (least == group).all():
            return group
        group = least


def rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from ``season, team_id, opponent_id, games, points`` (the summed margin) of each pair."""
    teams, place = np.unique(pairs["team_id"].to_numpy(dtype=str), return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent_id"].to_numpy(dtype=str))
    met = np.zeros((len(teams), len(teams)))
    met[place, opponent] = pairs["games"]
    points = np.bincount(place, pairs["points"], len(teams))
    games = met.sum(axis=1)
    # games * rating - sum of the opponents' ratings = points.  That leaves each linked group's mean open,
    # so the group's sum is added to each of its equations: it must be 0.
    group = linked_groups(met)
    rating = np.linalg.solve(np.diag(games) - met + (group[:, None] == group[None, :]), points)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, "games": games.astype("int64"),
                         "margin": points / games, "rating": rating + MEAN_RATING})


def team_ratings(games: DataFrame) -> DataFrame:
    """``season, team_id, games, margin, rating`` from games with both scores.

    A rating is the team's mean margin plus the mean rating of its opponents, for all teams of a season at once;
    the ratings of teams that games link average 100.  Games are first summed per pair of teams, so a season's
    task holds one row per pair, however many games there are.
    """
    margin = F.col("home_team_pts") - F.col("away_team_pts")
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), margin.alias("margin")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), (-margin).alias("margin")))))
    pairs = sides.groupBy("season", "team_id", "opponent_id").agg(F.count("margin").alias("games"), F.sum("margin").alias("points"))
    return pairs.groupBy("season").applyInPandas(rate_season, RATINGS_DDL)


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of all teams by season, from regular-season games; a repeated game counts once."""
    games = best_per_key(read_table(spark, folder, "games"), "game_id", game_order())
    return team_ratings(games.where("game_type = 'Regular Season' and home_team_pts is not null and away_team_pts is not null"))
