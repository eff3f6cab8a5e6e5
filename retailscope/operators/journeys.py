"""What each page contributes to visitors reaching the home page."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numbers import dround
from retailscope.operators.funnel import page_moves, page_steps

# Python workers may not have this package installed: ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GOAL = "home"


def reached_without(moves: pd.DataFrame, goal: str = GOAL) -> pd.DataFrame:
    """Chance to reach ``goal`` from the start, in all and without each page.

    ``moves`` has ``from_page`` (None: the start), ``to_page`` (None: the end)
    and ``n``. Without a page, all who would have come through it are lost:
    the chance ever to visit it, times the chance to reach the goal from there.
    """
    pages = sorted({page for page in moves["from_page"] if page is not None})
    place = {page: k for k, page in enumerate([None, *pages])}
    counts, reach = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for here, there, n in zip(moves["from_page"], moves["to_page"], moves["n"]):
        leaving[place[here]] += n
        if there == goal:
            reach[place[here]] += n
        elif there is not None:
            counts[place[here], place[there]] += n
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(place)) - counts / leaving[:, None])  # expected visits of each page from each other
    chance = visits @ (reach / leaving)
    lost = visits[0] / np.diag(visits) * chance
    return pd.DataFrame({"page": pages, "home_pct": 100 * chance[0], "home_pct_without": 100 * (chance[0] - lost[1:])})


def step_effect(views: DataFrame, goal: str = GOAL) -> DataFrame:
    """How many sessions would no longer reach ``goal`` if each page before it lost its visitors.

    Sessions end at their first ``goal``. They are taken to move on from a page
    by the shares of all moves from it, whatever came before. The moves are one
    row for each two pages; one task solves them, which suits some thousand pages.
    """
    steps = page_steps(views)
    view = F.struct("event_time", "event_id", "page")
    goals = steps.where(F.col("page") == goal).groupBy("session_id").agg(F.min(view).alias("reached"))
    steps = steps.join(goals, "session_id", "left").where(F.col("reached").isNull() | (view <= F.col("reached"))).drop("reached")
    starts = steps.groupBy("session_id").agg(F.min(view).page.alias("to_page")).select(F.lit(None).cast("string").alias("from_page"), "to_page")
    moves = page_moves(steps).where(F.col("from_page") != goal).select("from_page", "to_page").union(starts)
    moves = moves.groupBy("from_page", "to_page").agg(F.count("*").alias("n"))

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat(parts, ignore_index=True)
        if len(whole):
            yield reached_without(whole.astype(object).where(whole.notna(), None), goal)

    found = moves.coalesce(1).mapInPandas(solve, "page string, home_pct double, home_pct_without double")
    visited = steps.where(F.col("page") != goal).groupBy("page", "session_id").agg(F.lit(1)).groupBy("page").agg(F.count("*").alias("session_count"))
    sessions = starts.agg(F.count("*")).scalar()
    lost = (F.col("home_pct") - F.col("home_pct_without")) / 100 * sessions
    return found.join(visited, "page").select("page", "session_count", "home_pct", "home_pct_without", dround(lost).alias("lost_sessions"))
