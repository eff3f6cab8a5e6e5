"""Clickstream journey funnel.

Page views are deduplicated by event id, reduced to funnel steps (home,
onboarding, address selection), numbered in time order within each session,
joined into one path per session, visitor, member and channel, and labelled
with a named entry journey. The distribution reports each journey's share of
paths, visitors and members.

Sessions are numbered with a window partitioned by session. A session with
more than ``hot_session_events`` events (for example the NULL session, or an
automated visitor's session) would put all its rows into one task, so such
sessions are split into fixed time buckets, numbered per bucket in parallel
and shifted by the sizes of the earlier buckets. Paths of hot groups are
joined per bucket first and then bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import hour_floor
from retailscope.functions.labels import JOURNEYS, OTHER_JOURNEY, PAGE_STEPS, lookup
from retailscope.functions.numbers import dround, pct
from retailscope.functions.text import percent_text
from retailscope.operators.checks import failed_checks, later_copies
from retailscope.operators.joins import broadcast_if_small

VIEW_COLUMNS = ("event_id", "anonymous_id", "session_id", "member_id", "channel", "page", "event_time", "loaded_at")
EVENT_COLUMNS = ("event_id", "anonymous_id", "session_id", "member_id", "channel", "step", "event_time", "event_sequence")
PATH_KEYS = ("session_id", "anonymous_id", "member_id", "channel")
PATH_SEPARATOR = " -> "

# Sessions (and path groups) with more events than this are split into buckets.
HOT_SESSION_EVENTS = 1_000_000
# Width of a time bucket of a hot session, in seconds.
HOT_BUCKET_SECONDS = 60
# Steps per bucket when joining the path of a hot group.
HOT_PATH_STEPS = 100_000


def dedup_views(views: DataFrame) -> DataFrame:
    """One row per event id: the copy that arrived first (ties by the other columns).

    A grouped ``min`` over a struct led by ``loaded_at``: partial aggregation
    collapses copies before the shuffle.
    """
    rest = [c for c in VIEW_COLUMNS if c not in ("event_id", "loaded_at")]
    first = views.groupBy("event_id").agg(F.min(F.struct("loaded_at", *rest)).alias("v"))
    return first.select("event_id", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.loaded_at").alias("loaded_at"))


def page_step(page, steps: dict[str, str] | None = None) -> "F.Column":
    """Funnel step of a page: lower-cased, not trimmed, looked up in ``steps``; NULL for other pages."""
    p = F.col(page) if isinstance(page, str) else page
    return lookup(F.lower(p), PAGE_STEPS if steps is None else steps)


def hot_keys(df: DataFrame, keys: Sequence[str], limit: int = HOT_SESSION_EVENTS) -> DataFrame:
    """Keys with more than ``limit`` rows, flagged; bounded by rows / limit.

    Jobs write this small table before they use it: its size is then known,
    so it is broadcast and the events aren't shuffled to find their flag.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > limit).select(*keys, F.lit(True).alias("_hot"))


def _null_safe_join(df: DataFrame, flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    flags = broadcast_if_small(flags.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_hot"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(flags, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys])


def _epoch_seconds(t):
    """Whole seconds since 1970-01-01 of a zone-free timestamp, without any time zone."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))


def number_sessions(
    events: DataFrame,
    hot_session_events: int = HOT_SESSION_EVENTS,
    bucket_seconds: int = HOT_BUCKET_SECONDS,
    hot_sessions: DataFrame | None = None,
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Add ``event_sequence``: 1, 2, ... by event time, ties by event id, per session.

    A NULL session id is one session. ``hot_sessions`` is the result of
    :func:`hot_keys` if it's known already. With more ``keys``, each of their
    values in a session is numbered on its own.
    """
    order = [F.col("event_time"), F.col("event_id")]
    hot_sessions = hot_keys(events, keys, hot_session_events) if hot_sessions is None else hot_sessions
    marked = _null_safe_join(events, hot_sessions, keys)
    cold = marked.where(F.col("_hot").isNull()).drop("_hot")
    cold = cold.withColumn(
        "event_sequence", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    hot = marked.where(F.col("_hot").isNotNull()).drop("_hot").withColumn(
        "_bucket", F.floor(_epoch_seconds(F.col("event_time")) / F.lit(bucket_seconds))
    )
    local = hot.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    sizes = hot.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_b"), "_offset"
    )
    numbered = local.join(
        broadcast_if_small(offsets),
        [*[F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], F.col("_bucket") == F.col("_b")],
    ).withColumn("event_sequence", (F.col("_offset") + F.col("_local")).cast("int"))
    hot_out = numbered.drop(*[f"_k_{k}" for k in keys], "_b", "_offset", "_local", "_bucket")
    return cold.unionByName(hot_out)


def funnel_steps(views: DataFrame, steps: dict[str, str] | None = None, deduplicated: bool = False) -> DataFrame:
    """Deduplicated views mapped to funnel steps, other pages dropped.

    ``steps`` maps lower-cased page names to steps (the home, onboarding and
    address-selection pages by default). With ``deduplicated`` the views are
    known to hold each event id once (a store kept by the ingestion stream),
    and the deduplicating shuffle is skipped.
    """
    unique = views if deduplicated else dedup_views(views)
    stepped = unique.withColumn("step", page_step("page", steps)).where(F.col("step").isNotNull())
    return stepped.select(*[c for c in EVENT_COLUMNS if c != "event_sequence"])


def funnel_events(
    views: DataFrame,
    steps: dict[str, str] | None = None,
    hot_session_events: int = HOT_SESSION_EVENTS,
    bucket_seconds: int = HOT_BUCKET_SECONDS,
    deduplicated: bool = False,
) -> DataFrame:
    """The :func:`funnel_steps` of the views, numbered per session."""
    numbered = number_sessions(funnel_steps(views, steps, deduplicated), hot_session_events, bucket_seconds)
    return numbered.select(*EVENT_COLUMNS)


def session_paths(
    events: DataFrame,
    sep: str = PATH_SEPARATOR,
    hot_group_events: int = HOT_SESSION_EVENTS,
    bucket_steps: int = HOT_PATH_STEPS,
    hot_groups: DataFrame | None = None,
    keys: Sequence[str] = PATH_KEYS,
) -> DataFrame:
    """One path per session, visitor, member and channel (or other ``keys``): the steps joined in sequence order.

    NULL and ``''`` are distinct key values, so a login or a channel change
    inside a session gives several paths. Repeated steps are kept.
    ``hot_groups`` is the result of :func:`hot_keys` if it's known already.
    """
    ordered = f"listagg(step, '{sep}') WITHIN GROUP (ORDER BY event_sequence)"
    hot_groups = hot_keys(events, keys, hot_group_events) if hot_groups is None else hot_groups
    marked = _null_safe_join(events, hot_groups, keys)
    cold = marked.where(F.col("_hot").isNull()).groupBy(*keys).agg(F.expr(ordered).alias("path"))
    hot = marked.where(F.col("_hot").isNotNull()).withColumn(
        "_bucket", F.floor((F.col("event_sequence") - 1) / F.lit(bucket_steps))
    )
    pieces = hot.groupBy(*keys, "_bucket").agg(F.expr(ordered).alias("_piece"))
    hot_paths = pieces.groupBy(*keys).agg(
        F.expr(f"listagg(_piece, '{sep}') WITHIN GROUP (ORDER BY _bucket)").alias("path")
    )
    return cold.unionByName(hot_paths)


def journey_label(path, journeys: dict[str, str] | None = None) -> "F.Column":
    """Named entry journey of a whole path (whole-string match), else ``OTHER``."""
    p = F.col(path) if isinstance(path, str) else path
    return lookup(p, JOURNEYS if journeys is None else journeys, OTHER_JOURNEY)


def classify_paths(paths: DataFrame, journeys: dict[str, str] | None = None) -> DataFrame:
    """Each path row with its journey label."""
    return paths.withColumn("journey", journey_label("path", journeys))


def _member():
    m = F.col("member_id")
    return F.when(m.isNotNull() & (m != ""), m)


def funnel_distribution(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Share of each named journey in paths, distinct visitors and distinct members.

    ``OTHER`` paths are left out of every numerator and denominator. With
    ``by`` (for example the channel) the shares are computed within each
    group. Visitor and member shares can add up to more than 100.
    """
    keys = list(by)
    named = classified.where(F.col("journey") != OTHER_JOURNEY).select(*keys, "journey", "anonymous_id", _member().alias("member"))
    per_journey = named.groupBy(*keys, "journey").agg(
        F.count(F.lit(1)).alias("paths"),
        F.count_distinct("anonymous_id").alias("users"),
        F.count_distinct("member").alias("members"),
    )
    total_aggs = [
        F.count(F.lit(1)).alias("all_paths"),
        F.count_distinct("anonymous_id").alias("all_users"),
        F.count_distinct("member").alias("all_members"),
    ]
    if keys:
        totals = named.groupBy(*keys).agg(*total_aggs).select(*[F.col(k).alias(f"_t_{k}") for k in keys], "all_paths", "all_users", "all_members")
        cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
        joined = per_journey.join(totals, cond).drop(*[f"_t_{k}" for k in keys])
        all_paths, all_users, all_members = F.col("all_paths"), F.col("all_users"), F.col("all_members")
    else:
        # Grand totals as scalar subqueries; Spark merges them into one aggregate.
        totals = named.agg(*total_aggs)
        joined = per_journey
        all_paths, all_users, all_members = (totals.select(c).scalar() for c in ("all_paths", "all_users", "all_members"))
    out = joined.select(
        *keys, "journey",
        dround(pct("paths", all_paths), 2).alias("session_pct"),
        dround(pct("users", all_users), 2).alias("user_pct"),
        dround(pct("members", all_members), 2).alias("member_pct"),
    )
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in keys], "journey")


def funnel_distribution_text(distribution: DataFrame) -> DataFrame:
    """The distribution with each share printed as percent text (``'33.33%'``, ``'50%'``)."""
    return distribution.select(
        "journey", *[percent_text(c).alias(c) for c in ("session_pct", "user_pct", "member_pct")]
    ).orderBy("journey")


# Steps whose reach after onboarding is reported, in report order.
CONVERSION_STEPS = ("address_selection", "home", "onboarding")
ONBOARDING_STEP = "onboarding"


def step_conversion(
    events: DataFrame, after: str = ONBOARDING_STEP, steps: tuple[str, ...] = CONVERSION_STEPS
) -> DataFrame:
    """Per channel: of the sessions that reach ``after``, the share that reach each step later.

    A session is counted per channel it has events in (a NULL session id is
    one session, a NULL channel a channel). A step is reached after
    ``after`` when its last occurrence comes after the first ``after`` event,
    by event sequence, so ``after`` itself counts when it repeats. One
    grouped aggregate per session (combined map-side), then one per channel;
    channels without a session reaching ``after`` give no rows.
    """
    step, seq = F.col("step"), F.col("event_sequence")
    per_session = events.groupBy("channel", "session_id").agg(
        F.min(F.when(step == after, seq)).alias("_first"),
        *[F.max(F.when(step == s, seq)).alias(f"_last{i}") for i, s in enumerate(steps)],
    )
    first = F.col("_first")
    per_channel = per_session.groupBy("channel").agg(
        F.count(first).alias("sessions"),
        *[F.count_if(F.col(f"_last{i}") > first).alias(f"_reached{i}") for i in range(len(steps))],
    ).where(F.col("sessions") > 0)
    rows = F.array(*[
        F.struct(F.lit(s).alias("step"), F.col(f"_reached{i}").alias("reached_sessions"), F.lit(i).alias("_ord"))
        for i, s in enumerate(steps)
    ])
    out = per_channel.select("channel", "sessions", F.inline(rows))
    return out.select(
        "channel", "step", F.col("sessions").alias("onboarded_sessions"), "reached_sessions",
        dround(pct("reached_sessions", "sessions"), 2).alias("reach_pct"),
    ).orderBy(F.col("channel").asc_nulls_last(), F.col("_ord"))


PAGE_VIEW_CHECKS = (
    "redelivered_view", "blank_page", "untrimmed_page", "case_variant_page",
    "empty_member", "missing_visitor", "missing_session", "late_view",
)

# A view loaded more than this many hours after it happened is late.
LATE_VIEW_HOURS = 1


def page_view_quarantine(views: DataFrame, late_hours: int = LATE_VIEW_HOURS) -> DataFrame:
    """Raw page views behind each defect the funnel guards against, tagged by check.

    A view failing several checks appears once per check. For a redelivered
    event id, the copies after the first that arrived are counted; equal
    copies are one row with their ``row_count``.
    """
    page = F.col("page")
    trimmed = F.trim(page)
    checks = {
        "blank_page": page.isNull() | (trimmed == ""),
        "untrimmed_page": page.isNotNull() & (page != trimmed),
        "case_variant_page": page.isNotNull() & (page == trimmed) & (page != F.lower(page)),
        "empty_member": F.col("member_id") == "",
        "missing_visitor": F.col("anonymous_id").isNull(),
        "missing_session": F.col("session_id").isNull(),
        "late_view": F.col("loaded_at") > F.col("event_time") + F.make_dt_interval(F.lit(0), F.lit(late_hours)),
    }
    record = F.to_json(F.struct(*views.columns)).alias("record")
    # loaded_at leads, so that the first copy is the one that the funnel keeps
    copies = later_copies(views.select("event_id", "loaded_at", *[c for c in VIEW_COLUMNS if c not in ("event_id", "loaded_at")]), ["event_id"])
    redelivered = failed_checks({"redelivered_view": F.col("row_count")})
    return views.select(F.inline(failed_checks(checks)), record).unionByName(copies.select(F.inline(redelivered), record))


def page_steps(views: DataFrame) -> DataFrame:
    """The lower-cased pages of all sessions. Redelivered views count once; those without a session or with a blank page are left out."""
    kept = views.where(F.col("session_id").isNotNull() & F.rlike("page", F.lit(r"(?U)\S")))
    unique = kept.select(*[c for c in VIEW_COLUMNS if c != "loaded_at"]).distinct()
    return unique.select("session_id", "event_time", "event_id", F.lower("page").alias("page"), hour_floor("event_time").alias("hour"))


def page_moves(steps: DataFrame) -> DataFrame:
    """From each page view of :func:`page_steps` to the next one of its session (NULL after the last).

    Views are put in order within each hour of a session, and the hours are
    linked by their first and last views, so the views of a very long session
    are spread over many tasks.
    """
    within = Window.partitionBy("session_id", "hour").orderBy("event_time", "event_id", "page")
    inside = steps.select("session_id", F.col("page").alias("from_page"), F.lead("page").over(within).alias("to_page"))
    view = F.struct("event_time", "event_id", "page")
    hours = steps.groupBy("session_id", "hour").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    next_hour = F.lead("first.page").over(Window.partitionBy("session_id").orderBy("hour"))
    across = hours.select("session_id", F.col("last.page").alias("from_page"), next_hour.alias("to_page"))
    return inside.where(F.col("to_page").isNotNull()).unionByName(across)


def page_transitions(views: DataFrame) -> DataFrame:
    """How often each page is followed by each other page in a session, or ends the session (NULL)."""
    per_session = page_moves(page_steps(views)).groupBy("from_page", "to_page", "session_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("view_count"), F.count(F.lit(1)).alias("session_count"))
    return counts.withColumn("pct", pct("view_count", F.sum("view_count").over(Window.partitionBy("from_page"))))
