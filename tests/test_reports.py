import pytest

from statloom.plans import reports
from tests.oracle import assert_same_rows

CASES = [
    (reports.player_season_totals, reports.PLAYER_SEASON_TOTALS_SQL),
    (reports.team_season_records, reports.TEAM_SEASON_RECORDS_SQL),
    (reports.team_opponent_sides, reports.TEAM_OPPONENT_SIDES_SQL),
    (reports.head_to_head_records, reports.HEAD_TO_HEAD_RECORDS_SQL),
    (reports.home_win_share_by_season, reports.HOME_WIN_SHARE_BY_SEASON_SQL),
    (reports.points_pivot_by_game_type, reports.POINTS_PIVOT_BY_GAME_TYPE_SQL),
    (reports.latest_game_date, reports.LATEST_GAME_DATE_SQL),
    (reports.current_season, reports.CURRENT_SEASON_SQL),
    (reports.staging_game_types, reports.STAGING_GAME_TYPES_SQL),
    (reports.scoring_rank_within_team_season, reports.SCORING_RANK_WITHIN_TEAM_SEASON_SQL),
    (reports.game_outcome_by_rank, reports.GAME_OUTCOME_BY_RANK_SQL),
    (reports.running_career_points, reports.RUNNING_CAREER_POINTS_SQL),
    (reports.team_share_of_points, reports.TEAM_SHARE_OF_POINTS_SQL),
    (reports.latest_line_per_player, reports.LATEST_LINE_PER_PLAYER_SQL),
    (reports.top_single_game_scores, reports.TOP_SINGLE_GAME_SCORES_SQL),
    (reports.lines_meeting_thresholds, reports.LINES_MEETING_THRESHOLDS_SQL),
    (reports.milestone_counts, reports.MILESTONE_COUNTS_SQL),
    (reports.player_season_shooting, reports.PLAYER_SEASON_SHOOTING_SQL),
    (reports.boxscore_consistency_check, reports.BOXSCORE_CONSISTENCY_CHECK_SQL),
    (reports.cohort_leaderboard, reports.COHORT_LEADERBOARD_SQL),
    (reports.cumulative_points_by_state, reports.CUMULATIVE_POINTS_BY_STATE_SQL),
    (reports.win_rate_by_moon_phase, reports.WIN_RATE_BY_MOON_PHASE_SQL),
    (reports.prime_score_leaders, reports.PRIME_SCORE_LEADERS_SQL),
    (reports.multi_overtime_matchups, reports.MULTI_OVERTIME_MATCHUPS_SQL),
    (reports.known_game_keys, reports.KNOWN_GAME_KEYS_SQL),
    (reports.staging_duplicate_audit, reports.STAGING_DUPLICATE_AUDIT_SQL),
    (reports.unmapped_venues, reports.UNMAPPED_VENUES_SQL),
    (reports.staging_preview, reports.STAGING_PREVIEW_SQL),
    (reports.player_game_log, reports.PLAYER_GAME_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_statement(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_statement_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_games_with_inconsistent_boxscores_can_be_left_out(spark, odd):
    listed = reports.boxscore_consistency_check(spark, odd)
    games = spark.read.parquet(f"{odd}/games.parquet").join(listed, "game_id", "left_anti")
    counted = reports.team_season_records(spark, odd, listed).agg({"games": "sum"}).first()[0]
    assert not listed.isEmpty() and counted == 2 * games.where("home_team_pts <> away_team_pts").count()
