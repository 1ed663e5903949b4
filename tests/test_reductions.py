"""Bitmap counts and skylines against plain Python, on small made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest
from statloom.operators.skyline import skyline, unbeaten

FACTS = "player_id string, game_type string, pts int, ast int, mp decimal(6,2), venue string, double_double boolean"
FINDINGS = "finding long, player_id string, game_type string, stats array<struct<stat_name:string,operator:string,value:string>>"


def met(fact, stat, test, value):
    held = dict(zip(("player_id", "game_type", "pts", "ast", "mp", "venue", "double_double"), fact)).get(stat)
    if held is None or value is None:
        return False
    if test in ("=", "<>"):
        return ((str(held).lower() if isinstance(held, bool) else str(held)) == value) == (test == "=")
    try:
        a, b = float(held), float(value)
    except ValueError:
        return False
    return {">=": a >= b, "<=": a <= b, ">": a > b, "<": a < b}[test]


def test_skyline_reaches_what_all_rows_reach(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", None]), float(pick.randrange(20)), float(pick.randrange(20)), float(pick.randrange(20))) for _ in range(3000)]
    got = list(map(tuple, skyline(spark.createDataFrame(rows, "k string, x double, y double, z double"), ["k"], ["x", "y"], ["z"]).collect()))
    assert set(got) <= set(rows) and len(got) < 600
    beats = lambda a, b: a[0] == b[0] and a[1] >= b[1] and a[2] >= b[2] and a[3] <= b[3]
    assert all(any(beats(g, r) for g in got) for r in set(rows))
    assert skyline(spark.createDataFrame([], "k string, x double"), ["k"], ["x"]).count() == 0


def test_one_of_equal_rows_is_unbeaten():
    assert unbeaten(np.array([[1.0, 2], [2, 1], [1, 2], [0, 1]])).tolist() in ([0, 1], [1, 0])
