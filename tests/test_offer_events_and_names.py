"""Price reactions, times without stock, spellings, line versions and the refreshed fact, against plain Python."""

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retailscope.operators import price_events
from retailscope.operators.sales import current_lines, fact_as_doubles
from retailscope.operators.spelling import name_suggestions
from retailscope.plans import sales_jobs
from retailscope.plans.fact_versions import read_quarantine, refresh_fact
from retailscope.sources.tables import SALES_TABLES, read_table

START = datetime.datetime(2024, 3, 1)


def _offers():
    """Made-up submissions of few merchants and SKUs, many at the same instant."""
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        at = START + datetime.timedelta(hours=rng.choice([3, 7, 12]) * rng.randint(0, 40))
        rows.append((rng.choice("ABCD") if rng.random() < 0.97 else None, rng.choice(["x", "y", "z"]), rng.choice([1.0, 2.0, 3.0, 0.0, None]), rng.choice([0, 0, -1, 5, None]), at))
    return rows


@pytest.fixture(scope="module")
def offers(spark):
    rows = _offers()
    return rows, spark.createDataFrame(rows, "merchant_name string, sku string, last_price double, stock long, offered_at timestamp_ntz").repartition(4)


def _series(rows, column, best, wanted):
    found = defaultdict(dict)
    for row in rows:
        if row[0] is not None and row[column] is not None and wanted(row[column]):
            held = found[row[0], row[1]]
            held[row[4]] = best(held.get(row[4], row[column]), row[column])
    return {key: sorted(held.items()) for key, held in found.items()}


def test_price_reactions(offers):
    rows, df = offers
    changes = [(sku, at, name, b > a) for (name, sku), held in _series(rows, 2, min, lambda p: p > 0).items() for (_, a), (at, b) in zip(held, held[1:]) if a != b]
    found, totals = defaultdict(list), Counter(name for *_, name, _ in changes)
    for sku, at, name, rise in changes:
        earlier = [c for c in changes if c[0] == sku and c[1] < at and c[2] != name]
        if earlier and at - (last := max(c[1] for c in earlier)) <= datetime.timedelta(hours=24):
            for _, _, leader, led in (c for c in earlier if c[1] == last):
                found[leader, name].append(((at - last).total_seconds() / 3600, led == rise))
    want = {pair: (len(x), sum(same for _, same in x), len(x) * 100 / totals[pair[1]], sum(h for h, _ in x) / len(x)) for pair, x in found.items()}
    got = {(r.leader, r.follower): tuple(r)[2:] for r in price_events.price_reactions(df).collect()}
    assert want and {k: pytest.approx(v) for k, v in want.items()} == got


def test_stock_out_episodes(offers):
    rows, df = offers
    latest, want = max(row[4] for row in rows), set()
    for (name, sku), held in _series(rows, 3, max, lambda _: True).items():
        start, n = None, 0
        for at, level in [*held, (None, 1)]:
            if level <= 0:
                start, n = start or at, n + 1
            elif start:
                want.add((name, sku, start, at, n, ((at or latest) - start).total_seconds() / 3600))
                start, n = None, 0
    assert want and set(map(tuple, price_events.stock_out_episodes(df).collect())) == want


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names(spark):
    rng = random.Random(2)
    names = ["Kıy", "Kıyı", "Ege", " ege", "EGE", "a", "b", "ab", "ac", "abc", "", "  ", None, "Güney", "Güneyy", "Gney"]
    names += ["".join(rng.choice("aBç") for _ in range(rng.randint(1, 8))) for _ in range(150)]
    rows = [(column, name) for name in names for column in ("p", "q") for _ in range(rng.randint(0, 3))]
    counts, want = Counter(row for row in rows if row[1] and row[1].strip()), set()
    for (column, a), n in counts.items():
        for (other, b), m in counts.items():
            x, y = a.strip().lower(), b.strip().lower()
            if column == other and a != b and m >= n and (d := _distance(x, y)) <= 2 and 3 * d <= max(len(x), len(y)):
                want.add((column, a, b, d, n, m))
    assert set(map(tuple, name_suggestions(spark.createDataFrame(rows, "column_name string, name string")).collect())) == want


def test_latest_version_of_each_line(spark):
    kind = "order_id string, category string, sku string, item_category_id string, merchant_id string, updated_at timestamp_ntz, sales long, pieces long, returns long, cancels long"
    day = [START + datetime.timedelta(days=k) for k in range(3)]
    rows = [("o", "c", "s", "i", m, at, 5, 1, back, 0) for m, at, back in [("m", day[0], 0), ("m", day[2], 5), ("m", day[2], 4), (None, day[1], 0), (None, day[0], None)]]
    found = current_lines(spark.createDataFrame(rows, kind)).collect()
    got = sorted((r.merchant_id or "", r.updated_at, int(r.net_sales), r.first_updated_at, r.version_count) for r in found)
    assert got == [("", day[1], 5, day[0], 2), ("m", day[2], 0, day[0], 2), ("m", day[2], 1, day[0], 2)]


def test_refreshed_fact_equals_a_rebuilt_one(spark, small_dir, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "fact")
    raw = {name: read_table(spark, small_dir, name) for name in SALES_TABLES}

    def add(name, rows):
        rows.write.mode("append").parquet(f"{source}/{name}.parquet")

    def check():
        found = refresh_fact(spark, source, folder)
        want = sales_jobs.sales_fact_build(spark, source)
        assert fact_as_doubles(found).exceptAll(want).count() == want.exceptAll(fact_as_doubles(found)).count() == 0
        return {file for file in found.inputFiles()}

    for name, rows in raw.items():
        add(name, rows.where(F.crc32(F.col(rows.columns[0])) % 5 > 0))
    first = check()
    assert check() == first
    late = raw["order_lines"].where((F.crc32("order_id") % 5 == 0) & (F.year("updated_at") == 2018))
    add("order_lines", late)
    add("order_lines", raw["order_lines"].where("year(updated_at) = 2019").limit(50).where(F.crc32("order_id") % 5 > 0))  # repeats change nothing
    second = check()
    assert {f for f in first if "year=2018" not in f} == {f for f in second if "year=2018" not in f} and first != second
    for name in ("brands", "merchants", "order_customers"):
        add(name, raw[name].where(F.crc32(F.col(raw[name].columns[0])) % 5 == 0))
    check()
    invalid = sales_jobs.invalid_line_table(spark, source)
    assert read_quarantine(spark, folder).count() == invalid.count() > 0
