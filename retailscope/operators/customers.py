"""Customer segment reports over the sales fact.

Each report makes one aggregate per customer (or per customer and month) and
derives segments from it, instead of joining an aggregate back to its input.
Global values such as the latest date are scalar subqueries: Spark computes
them once and passes them to the tasks as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import month_boundaries
from retailscope.functions.numbers import dround, pct


def repeat_customers(fact: DataFrame, year: int = 2018, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` distinct orders in ``year``, as one count."""
    per_customer = (
        fact.where((F.col("year") == year) & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    )
    return per_customer.agg(F.count_if(F.col("orders") >= min_orders).alias("customer_count"))


def yearly_repeat_customers(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Active and repeat customers in every year."""
    # The NULL customer stays in as a group so that a year with rows keeps its row.
    per_customer = (
        fact.where(F.col("year").isNotNull())
        .groupBy("year", "customer_id").agg(F.count_distinct("order_id").alias("orders"))
    )
    known = F.col("customer_id").isNotNull()
    return per_customer.groupBy("year").agg(
        F.count("customer_id").alias("active_customers"),
        F.count_if(known & (F.col("orders") >= min_orders)).alias("repeat_customers"),
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """One lifetime row per customer: first and last purchase, orders, lines, net sales."""
    day = F.to_date("updated_at")
    agg = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(day).alias("first_purchase_date"),
        F.max(day).alias("last_purchase_date"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_sales").alias("net_sales"),
    )
    return agg.select(
        "customer_id", "first_purchase_date", "last_purchase_date", "first_month", "last_month",
        "order_count", "line_count", dround("net_sales", 2).alias("net_sales"),
    )


def lapsed_customers(fact: DataFrame, months: int = 2) -> DataFrame:
    """Customers whose last purchase is exactly ``months`` calendar months before the latest date.

    The latest date is taken over all rows. The NULL customer is one group; if
    it qualifies it reports 0 orders and NULL sales.
    """
    day = F.to_date("updated_at")
    latest = fact.select(F.max(day)).scalar()
    per_customer = fact.groupBy("customer_id").agg(
        F.max(day).alias("last_purchase_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_sales").alias("lifetime_net_sales"),
    )
    since = month_boundaries(latest, F.col("last_purchase_date"))
    known = F.col("customer_id").isNotNull()
    out = per_customer.select(
        "customer_id",
        "last_purchase_date",
        since.alias("months_since"),
        F.when(known, F.col("order_count")).otherwise(F.lit(0)).cast("bigint").alias("order_count"),
        F.when(known, dround("lifetime_net_sales", 2)).alias("lifetime_net_sales"),
    ).where(F.col("months_since") == months)
    return out.orderBy(F.col("lifetime_net_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last())


NEW, EXISTING, TOTAL = "New", "Existing", "Total"


def new_vs_existing_customers(fact: DataFrame, lookback_months: int = 2) -> DataFrame:
    """Recently active customers split into new and existing ones, with a total row.

    Cutoff = latest month over all rows minus ``lookback_months``, inclusive.
    A customer is active if its last month is on or after the cutoff, and new
    if its first month is too.
    """
    latest_month = fact.select(F.max("year_month")).scalar()
    cutoff = F.add_months(latest_month, -lookback_months)
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month")
    )
    with_cutoff = per_customer.withColumn("cutoff", cutoff)
    active = F.col("last_month") >= F.col("cutoff")
    counts = with_cutoff.agg(
        F.count_if(active).alias("total"),
        F.count_if(active & (F.col("first_month") >= F.col("cutoff"))).alias("new"),
        F.count_if(active & (F.col("first_month") < F.col("cutoff"))).alias("existing"),
    )

    def row(label, count, order):
        return F.struct(F.lit(label).alias("customer_type"), F.col(count).alias("customer_count"), F.lit(order).alias("ord"))

    rows = counts.select(
        "total",
        F.inline(F.array(row(TOTAL, "total", 0), row(NEW, "new", 1), row(EXISTING, "existing", 2))),
    ).where((F.col("customer_type") == TOTAL) | (F.col("customer_count") > 0))
    share = F.when(F.col("customer_type") == TOTAL, F.lit(100.0)).otherwise(
        dround(F.try_divide(F.col("customer_count") * 100.0, F.col("total").cast("double")), 2)
    )
    return rows.select(
        "customer_type", F.col("customer_count").cast("bigint").alias("customer_count"), share.alias("pct"), "ord"
    ).orderBy("ord").drop("ord")


def customer_type_trend(fact: DataFrame, lookback_months: int = 2) -> DataFrame:
    """New and existing active customers for every month, each taken as the latest month.

    Each (customer, month) activity counts towards the ``lookback_months + 1``
    months it is active for, a bounded fan-out; months not present in the
    data are dropped by a semi join with the months present.
    """
    months_present = fact.where(F.col("year_month").isNotNull()).select(F.col("year_month").alias("as_of_month")).distinct()
    known = fact.where(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
    activity = known.select("customer_id", "year_month").distinct()
    firsts = known.groupBy("customer_id").agg(F.min("year_month").alias("first_month"))
    spread = activity.select(
        "customer_id",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(lookback_months)), lambda i: F.add_months(F.col("year_month"), i))).alias("as_of_month"),
    ).distinct()
    spread = spread.join(months_present, "as_of_month", "left_semi").join(firsts, "customer_id")
    is_new = F.col("first_month") >= F.add_months(F.col("as_of_month"), -lookback_months)
    agg = spread.groupBy("as_of_month").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(is_new).alias("new_customers"),
    )
    # Months present without any known customer still get a row, with zero counts.
    agg = months_present.join(agg, "as_of_month", "left").select(
        "as_of_month",
        F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
    )
    return agg.select(
        "as_of_month", "total_customers", "new_customers",
        (F.col("total_customers") - F.col("new_customers")).alias("existing_customers"),
        dround(F.try_divide(F.col("new_customers") * 100.0, F.col("total_customers").cast("double")), 2).alias("new_pct"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohort retention: of the customers who first bought in a month, how many buy n months later.

    A customer (non-NULL id) is active in every month with a fact line and
    belongs to the cohort of its first such month. One row per cohort month and
    month offset with at least one active customer; offset 0 is the whole
    cohort, so its ``retention_pct`` is 100.

    The active months of a customer are gathered with a map-side combined set,
    bounded by the months the data spans, so a customer with a third of all
    lines still sends at most one small set per task and no second shuffle of
    the lines is needed.
    """
    months = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.collect_set("year_month").alias("_months"))
    )
    cohort = F.array_min("_months")
    offsets = months.select(cohort.alias("cohort_month"), F.explode("_months").alias("_month"))
    counts = offsets.groupBy("cohort_month", month_boundaries("_month", "cohort_month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # About 40 cohorts of about 40 offsets: the cohort size is a window over a small result.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
        dround(pct("active_customers", size), 2).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def cohort_retention_by_region(fact: DataFrame) -> DataFrame:
    """:func:`cohort_retention` split by the region of each customer's first order.

    The first order is that of the earliest line, ties by order id and then by
    region, a NULL region last. Later orders from elsewhere stay with it.
    """
    first = F.min(F.struct("updated_at", "order_id", F.col("region").isNull().alias("unknown"), "region"))
    months = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.collect_set("year_month").alias("months"), first.alias("first"))
    )
    active = months.select(F.array_min("months").alias("cohort_month"), "first.region", F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "region", month_boundaries("month", "cohort_month").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max("active_customers").over(Window.partitionBy("cohort_month", "region"))  # all are active in month 0
    return counts.select(
        "cohort_month", "region", "months_later", size.alias("cohort_size"), "active_customers",
        dround(pct("active_customers", size), 2).alias("retention_pct"),
    )


def customer_measures(fact: DataFrame) -> DataFrame:
    """Days since the last purchase, orders and net sales (exact) of every known customer."""
    day = F.to_date("updated_at")
    latest = fact.select(F.max(day)).scalar()
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(day).alias("last_day"), F.count_distinct("order_id").alias("order_count"), F.sum("net_sales").alias("net_sales")
    )
    return per_customer.select("customer_id", F.datediff(latest, "last_day").alias("recency_days"), "order_count", "net_sales")


# Values are ranked in ranges of this width, each of which holds few distinct amounts in cents.
RANK_RANGE = 1000


def fifth_limits(values: DataFrame) -> DataFrame:
    """One row with the values that end the lowest one, two, three and four fifths of the column ``value``.

    NULL is the lowest value. Equal values are counted before they are ranked,
    and each range of values is ranked by itself, so no task holds all of them.
    """
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col("value") / RANK_RANGE))
    ranges = counted.groupBy("range").agg(F.sum("n").alias("in_range"))
    ranges = ranges.select(
        F.col("range").alias("of_range"),
        (F.sum("in_range").over(Window.orderBy("range")) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(Window.partitionBy()).alias("total"),
    )
    ranked = counted.join(ranges, F.col("range").eqNullSafe(F.col("of_range"))).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    )

    def limit(k: int):
        nth = F.expr(f"({k} * total + 4) div 5")
        return F.max(F.when((F.col("upto") - F.col("n") < nth) & (nth <= F.col("upto")), F.col("value")))

    return ranked.agg(F.array(*map(limit, range(1, 5))).alias("limits"))


def customer_rfm_scores(measures: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and net sales, by the share of customers that are worse.

    ``measures`` is a stored table of :func:`customer_measures`, as it is read
    several times. A customer worse than whom are k fifths of all gets 1 + k.
    """

    def score(value):
        limits = fifth_limits(measures.select(value.alias("value"))).scalar()
        above = [F.coalesce(value > limits[k], value.isNotNull()).cast("int") for k in range(4)]
        return F.lit(1) + above[0] + above[1] + above[2] + above[3]

    sales = F.round("net_sales", 2)
    return measures.select(
        "customer_id", "recency_days", "order_count", sales.cast("double").alias("net_sales"),
        score(-F.col("recency_days")).alias("recency_score"),
        score(F.col("order_count")).alias("frequency_score"),
        score(sales).alias("monetary_score"),
    )
