"""Hash-bucketed A/B test readout and its significance test.

Visitors are split into arms by the parity of the FarmHash Fingerprint64 of
their id, so the arm is stable across runs, tables and partitionings. The
hash is the only Python step and runs once per distinct visitor, after the
per-visitor aggregate, in Arrow batches.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Python workers may not have this package installed: ship the UDF code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from retailscope.functions.fingerprint import fingerprint64
from retailscope.functions.numbers import dround

CONTROL, VARIANT = "control", "variant"


def arm_of(visitor, arms: tuple[str, str] = (CONTROL, VARIANT)) -> Column:
    """The first arm for an even fingerprint, the second for an odd one; NULL id, NULL arm."""
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    parity = F.pmod(fingerprint64(v), F.lit(2))
    even, odd = arms
    return F.when(v.isNotNull(), F.when(parity == 0, F.lit(even)).otherwise(F.lit(odd)))


def assign_arms(views: DataFrame, id_col: str = "anonymous_id", arms: tuple[str, str] = (CONTROL, VARIANT)) -> DataFrame:
    """One row per distinct non-NULL visitor id with its arm, hashed once per id."""
    ids = views.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return ids.select(id_col, arm_of(id_col, arms).alias("arm"))


def visitor_flags(
    views: DataFrame, exposure: str = "onboarding", goal: str = "home", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per non-NULL visitor (and ``by`` keys): whether any view is the exposure page and any the goal page.

    Pages match exactly (case-sensitive, untrimmed); order, sessions and
    repeats do not matter.
    """
    page = F.col("page")
    return views.where(F.col("anonymous_id").isNotNull()).groupBy(*by, "anonymous_id").agg(
        F.max(F.coalesce(page == exposure, F.lit(False))).alias("exposed"),
        F.max(F.coalesce(page == goal, F.lit(False))).alias("completed"),
    )


def ab_completion(
    views: DataFrame, exposure: str = "onboarding", goal: str = "home", by: tuple[str, ...] = ()
) -> DataFrame:
    """Goal completion per arm among exposed visitors, sorted by arm.

    With ``by`` (for example the channel) visitors are flagged and counted
    within each key: a visitor seen on two channels counts on each.
    """
    exposed = visitor_flags(views, exposure, goal, by).where(F.col("exposed"))
    armed = exposed.withColumn("arm", arm_of("anonymous_id"))
    agg = armed.groupBy(*by, "arm").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("completed")).alias("completed_users"),
    )
    rate = F.try_divide(F.col("completed_users") * 100.0, F.col("total_users").cast("double"))
    return agg.select(
        *by, "arm", "total_users", "completed_users", dround(rate, 2).alias("completion_pct")
    ).orderBy(*[F.col(k).asc_nulls_last() for k in by], "arm")


def _two_sided_p_batch(z: pd.Series) -> pd.Series:
    """Two-sided standard normal tail probability, 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    values = z.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([math.erfc(abs(x) / math.sqrt(2.0)) if not math.isnan(x) else np.nan for x in values])
    return pd.Series(out).where(~np.isnan(out), None)


@functools.cache
def _two_sided_p():
    # Built on first use: a pandas UDF needs an active Spark session.
    return pandas_udf(_two_sided_p_batch, "double")


def ab_significance(readout: DataFrame, alpha: float = 0.05, by: tuple[str, ...] = ()) -> DataFrame:
    """Pooled two-proportion z-test of variant against control on a per-arm readout.

    One row (per ``by`` key): both completion rates, their difference in
    points, z and the two-sided p-value (4 decimals), and whether p < ``alpha``.
    z, p and the decision are NULL when an arm is empty or the pooled variance
    is 0.
    """
    arm = F.col("arm")

    def n(a):
        return F.coalesce(F.sum(F.when(arm == a, F.col("total_users"))), F.lit(0)).cast("double")

    def x(a):
        return F.coalesce(F.sum(F.when(arm == a, F.col("completed_users"))), F.lit(0)).cast("double")

    counts = readout.groupBy(*by).agg(
        n(CONTROL).alias("nc"), x(CONTROL).alias("xc"), n(VARIANT).alias("nv"), x(VARIANT).alias("xv")
    )
    pc = F.try_divide(F.col("xc"), F.col("nc"))
    pv = F.try_divide(F.col("xv"), F.col("nv"))
    pooled = F.try_divide(F.col("xc") + F.col("xv"), F.col("nc") + F.col("nv"))
    variance = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("nc")) + F.try_divide(F.lit(1.0), F.col("nv")))
    valid = (F.col("nc") > 0) & (F.col("nv") > 0) & (variance > 0)
    z = F.when(valid, (pv - pc) / F.sqrt(variance))
    with_z = counts.select(
        *by, (pc * 100).alias("control_rate"), (pv * 100).alias("variant_rate"), z.alias("z")
    ).withColumn("p", _two_sided_p()(F.col("z")))
    return with_z.select(
        *by,
        dround("control_rate", 2).alias("control_pct"),
        dround("variant_rate", 2).alias("variant_pct"),
        dround(F.col("variant_rate") - F.col("control_rate"), 2).alias("diff_points"),
        dround("z", 4).alias("z_score"),
        dround("p", 4).alias("p_value"),
        F.when(F.col("p").isNotNull(), F.col("p") < alpha).alias("significant"),
    )


SHIP, DO_NOT_SHIP, KEEP_TESTING = "ship", "do_not_ship", "keep_testing"


def experiment_decision(result: DataFrame) -> DataFrame:
    """Ship the variant when it wins significantly, reject it when it loses significantly, else keep testing."""
    sig = F.coalesce(F.col("significant"), F.lit(False))
    diff = F.col("diff_points")
    decision = F.when(sig & (diff > 0), F.lit(SHIP)).when(sig & (diff < 0), F.lit(DO_NOT_SHIP)).otherwise(F.lit(KEEP_TESTING))
    reason = (
        F.when(F.col("p_value").isNull(), F.lit("no test possible: an arm is empty or completion does not vary"))
        .when(sig & (diff > 0), F.lit("variant completes significantly more often"))
        .when(sig & (diff < 0), F.lit("variant completes significantly less often"))
        .otherwise(F.lit("difference is not significant"))
    )
    return result.select("*", decision.alias("decision"), reason.alias("reason"))


#: Times that the visitors are drawn anew.
DRAWS = 20_000


def completion_interval(readout: DataFrame, share: float = 0.95) -> DataFrame:
    """The range in which the true difference between the arms plausibly lies.

    ``readout`` has one row for each arm, from :func:`ab_completion`. If n
    visitors are drawn from an arm with replacement, the number that completed
    is a binomial one, so drawing needs the arm's two counts only, however many
    visitors it has. The same counts give the same interval. Returns
    ``diff_points`` (variant minus control), ``low_points`` and ``high_points``;
    null if an arm is empty.
    """
    arms = readout.agg(*(
        F.coalesce(F.sum(F.when(F.col("arm") == arm, F.col(column))), F.lit(0)).alias(f"{arm}_{column}")
        for arm in (CONTROL, VARIANT) for column in ("total_users", "completed_users")
    ))

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for of, wins, seen, won in part.itertuples(index=False):
                if of and seen:
                    rng = np.random.default_rng(20_240_301)
                    found = 100 * (rng.binomial(seen, won / seen, DRAWS) / seen - rng.binomial(of, wins / of, DRAWS) / of)
                    low, high = np.quantile(found, [(1 - share) / 2, (1 + share) / 2])
                    yield pd.DataFrame({"diff_points": [100 * (won / seen - wins / of)], "low_points": [low], "high_points": [high]})
                else:
                    yield pd.DataFrame({name: pd.Series([None], dtype="float64") for name in ("diff_points", "low_points", "high_points")})

    return arms.mapInPandas(draw, "diff_points double, low_points double, high_points double")
