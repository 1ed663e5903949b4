"""Team ratings on small made-up seasons and on stored games."""

from collections import defaultdict

import pytest

from statloom.plans.ratings import team_ratings, team_strength_ratings

GAMES = "season int, home_team_id string, away_team_id string, home_team_pts int, away_team_pts int"


def check(rows, games):
    """Each rating is the mean margin plus the mean of the opponents' ratings."""
    rating = {(r["season"], r["team_id"]): r for r in rows}
    met = defaultdict(list)
    for season, home, away, home_pts, away_pts in games:
        met[season, home].append((home_pts - away_pts, (season, away)))
        met[season, away].append((away_pts - home_pts, (season, home)))
    assert set(met) == set(rating) and len(rows) == len(rating)
    for team, played in met.items():
        margin = sum(m for m, _ in played) / len(played)
        assert rating[team]["games"] == len(played) and rating[team]["margin"] == pytest.approx(margin)
        opponents = sum(rating[o]["rating"] for _, o in played) / len(played)
        assert rating[team]["rating"] == pytest.approx(margin + opponents, abs=1e-8)
    return {team: r["rating"] for team, r in rating.items()}


def test_two_linked_groups_and_a_long_chain(spark):
    games = [(1, "a", "b", 90, 80), (1, "b", "c", 70, 75), (1, "a", "b", 81, 80), (1, "x", "y", 100, 60)]
    games += [(2, f"t{i:03}", f"t{i + 1:03}", 50 + i % 7, 52) for i in range(120)]
    got = check(team_ratings(spark.createDataFrame(games, GAMES)).collect(), games)
    for group in [[(1, t) for t in "abc"], [(1, t) for t in "xy"], [(2, f"t{i:03}") for i in range(121)]]:
        assert sum(got[t] for t in group) / len(group) == pytest.approx(100)
    assert team_ratings(spark.createDataFrame([], GAMES)).isEmpty()


def test_stored_seasons(spark, odd, sf001):
    for folder in (odd, sf001):
        stored = {}
        for g in spark.read.parquet(f"{folder}/games.parquet").collect():
            order = [(v is not None, v) for v in (None if None in (g["home_team_pts"], g["away_team_pts"]) else
                                                  g["home_team_pts"] + g["away_team_pts"], g["venue"])]
            stored[g["game_id"]] = max(stored.get(g["game_id"], (order, g)), (order, g), key=lambda x: x[0])
        games = [(g["season"], g["home_team_id"], g["away_team_id"], g["home_team_pts"], g["away_team_pts"])
                 for _, g in stored.values() if g["game_type"] == "Regular Season" and None not in (g["home_team_pts"], g["away_team_pts"])]
        check(team_strength_ratings(spark, folder).collect(), games)
