"""Work over rows in order against plain Python, learned click rates, and logs as skewed as given ones."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from adrank import jobs, schemas
from adrank.operators import usable_ad_rows
from adrank.operators.ranges import latest_before, rank_across, running_totals
from adrank.plans import learned, models
from adrank.plans.synthetic import generate_lifelike_logs
from adrank.sources.tables import LogTables, read_logs


def test_totals_ranks_and_marks_equal_plain_python(spark):
    rng = random.Random(1)
    # Half of all rows are in one group, which spans several ranges.
    rows = [(i, "hot" if i % 2 else f"g{i % 7}", rng.randrange(5)) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, g string, n long").repartition(8)

    totals = {r.id: r.before for r in running_totals(table, ["g", "id"], F.col("n"), "before").collect()}
    expected, total = {}, 0
    for i, _, n in sorted(rows, key=lambda row: (row[1], row[0])):
        expected[i], total = total, total + n
    assert totals == expected

    ranks = {r.id: r.position for r in rank_across(table, ["g"], [F.desc("n"), F.col("id")], "position").collect()}
    seen: Counter = Counter()
    for i, g, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        seen[g] += 1
        assert ranks[i] == seen[g]

    marks = spark.createDataFrame([(100, "a"), (101, "b"), (2500, "c")], "id long, mark string")
    got = {r.id: r.mark for r in latest_before(table, "id", marks, "mark").collect()}
    assert got == {i: None if i < 100 else "a" if i == 100 else "b" if i < 2500 else "c" for i, _, _ in rows}


def lifelike(spark, logs: LogTables, **options) -> Counter:
    return Counter(map(tuple, generate_lifelike_logs(spark, logs, **options).collect()))


def test_lifelike_logs_keep_the_skew_of_the_given_ones(spark, odd):
    logs = read_logs(spark, odd)
    made = lifelike(spark, logs)
    counts = {
        "ads_views": models.event_type_counts(logs.ads_views, logs.advertiser_ids).collect(),
        "product_views": models.product_view_counts(logs.product_views, logs.advertiser_ids).collect(),
    }
    for source, rows in counts.items():
        for names in (["advertiser_id"], ["advertiser_id", "product_id"], ["advertiser_id", "product_id", "type"], ["date"]):
            names = [name for name in names if name in rows[0]]
            given, drawn = Counter(), Counter()
            for row in rows:
                given[tuple(row[name] for name in names)] += row["count"]
            places = [("source", "advertiser_id", "product_id", "type", "date").index(name) for name in names]
            for row, n in made.items():
                if row[0] == source:
                    drawn[tuple(row[k] for k in places)] += n
            assert drawn.total() == 2 * given.total() and drawn.keys() <= given.keys()
            assert all(abs(drawn[key] - 2 * n) <= 6 * math.sqrt(2 * n) + 6 for key, n in given.items())
    split = LogTables(logs.advertiser_ids, logs.ads_views.repartition(5), logs.product_views.repartition(3))
    assert lifelike(spark, split) == made != lifelike(spark, logs, seed=5)
    assert not lifelike(spark, LogTables(logs.advertiser_ids, logs.ads_views.limit(0), logs.product_views.limit(0)))


def test_learned_rates_equal_plain_python(spark):
    rng = random.Random(2)
    events = []
    for k in range(60):
        rate = rng.choice([0.02, 0.1, 0.5])
        events += [(f"A{k % 4}", f"p{k}", "click" if rng.random() < rate else "impression") for _ in range(rng.randrange(1, 80))]
    rows = [(*event, "2024-05-01", None) for event in events] + [("A0", "p0", "click", "2024-05-03", None)] * 50
    log = spark.createDataFrame(rows, schemas.ADS_VIEWS)
    listed = spark.createDataFrame([(f"A{k}",) for k in range(4)], schemas.ADVERTISER_IDS)

    products = {key: [0, 0] for key in {event[:2] for event in events}}
    advertisers = {f"A{k}": [0, 0] for k in range(4)}
    for advertiser, product, kind in events:
        for count in (products[advertiser, product], advertisers[advertiser]):
            count[0] += kind == "click"
            count[1] += 1
    overall = (sum(c for c, _ in advertisers.values()) + 0.5) / (len(events) + 1)

    def best(predict) -> float:
        """The strength under which every event is predicted best by all others."""
        def gain(strength: float) -> float:
            chances = (predict(event, event[2] == "click", strength) for event in events)
            return sum(math.log(chance if event[2] == "click" else 1 - chance) for event, chance in zip(events, chances))

        return max(learned.STRENGTHS, key=gain)

    def of_advertiser(event, left_out: int, strength: float, one: int = 1) -> float:
        clicks, n = advertisers[event[0]]
        return (clicks - left_out + strength * overall) / (n - one + strength)

    outer = best(of_advertiser)

    def of_product(event, left_out: int, strength: float, one: int = 1) -> float:
        clicks, n = products[event[:2]]
        return (clicks - left_out + strength * of_advertiser(event, left_out, outer, one)) / (n - one + strength)

    inner = best(of_product)
    expected = {key: of_product(key, 0, inner, 0) for key in products}
    got = learned.click_rates(log, listed, "2024-05-02").collect()
    assert {(r.advertiser_id, r.product_id) for r in got} == expected.keys()
    assert all(math.isclose(r.click_rate, expected[r.advertiser_id, r.product_id], rel_tol=1e-9) for r in got)
    for advertiser in advertisers:
        own = sorted((r for r in got if r.advertiser_id == advertiser), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.click_rate, r.product_id))
    assert learned.click_rates(log, listed, "2024-04-01").count() == 0


def test_learned_rates_predict_later_days_better_than_one_rate(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rates = jobs.learned_click_rates(spark, folder, "2024-05-23")
    rows = usable_ad_rows(read_logs(spark, folder).ads_views).where(F.col("type").isin("click", "impression"))
    clicked = F.col("type") == "click"
    past = rows.where("date <= '2024-05-23'").join(rates, ["advertiser_id", "product_id"], "left_semi")
    one = past.agg(F.avg(clicked.cast("int"))).first()[0]
    later = rows.where("date > '2024-05-23'").join(rates, ["advertiser_id", "product_id"])

    def loss(rate):
        return -F.avg(F.ln(F.when(clicked, rate).otherwise(1 - rate)))

    learned_loss, one_loss = later.agg(loss(F.col("click_rate")), loss(F.lit(one))).first()
    assert learned_loss <= 0.985 * one_loss


def test_lifelike_events_are_drawn_without_sorting_them(spark, odd):
    logs = read_logs(spark, odd)
    plan = generate_lifelike_logs(spark, logs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 2
