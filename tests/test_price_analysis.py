"""Index variants, prices in force, breaks, samples and code groups against plain versions."""

from __future__ import annotations

import random
import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from cpikit.operators import matching, replicas, series_math
from cpikit.plans import cpi, price_analysis
from cpikit.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.001", "odd"]
USABLE = "price > 0 AND NOT isnan(price) AND price < 'inf'::DOUBLE"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def plain_groups(products):
    words = {p: frozenset(re.findall(r'[^\s,"()]+', unicodedata.normalize("NFKC", n or "").lower())) for p, n in products}
    parent = {p: p for p in words}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    by_word = defaultdict(list)
    for p, own in words.items():
        for word in own:
            by_word[word].append(p)
    for p, own in words.items():
        for q in {q for word in own for q in by_word[word] if q > p}:
            if 3 * len(own & words[q]) >= 2 * len(own | words[q]):
                a, b = sorted((root(p), root(q)))
                parent[b] = a
    groups = defaultdict(int)
    for p in words:
        groups[root(p)] += 1
    return [(p, root(p), groups[root(p)]) for p in words]


@pytest.mark.parametrize("folder", FOLDERS)
def test_code_groups_equal_all_pairs(spark, folder):
    products = read_table(spark, data_dir(folder), "product_catalog").select("product_id", "name").distinct()
    got = matching.name_groups(products)
    assert_same_rows(_rows(got), plain_groups(_rows(products)))


def test_code_groups_of_made_up_names(spark):
    # A word in every name, chains of like names, other spellings of the same name, no words at all.
    names = [f"tea w{i} w{i + 1} w{i + 2} w{i + 3}" for i in range(0, 90, 3)] + [f"tea x{i} x{i + 1} x{i + 2} x{i + 3} x{i + 4}" for i in range(40)]
    names += ["ＴＥＡ　Green (500g)", "green, tea \"500G\" tea", "tea", "TEA tea", None, "", " ,()", "a b", "a b c", "c b"]
    products = spark.createDataFrame([(f"{i:03d}", n) for i, n in enumerate(names)], "product_id string, name string")
    assert_same_rows(_rows(matching.name_groups(products)), plain_groups(_rows(products)))
    assert matching.name_groups(products.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_month_effects_equal_dense_least_squares(spark, folder):
    con = duck(data_dir(folder))
    weights = {r.category_id: r.weight for r in price_analysis.wts.category_weights(read_table(spark, data_dir(folder), "category_tree")).where("weight is not null").groupBy("category_id").agg({"weight": "sum"}).toDF("category_id", "weight").collect()}
    facts = con.sql(f"""SELECT category_id, product_id, date_trunc('month', date)::DATE m, avg(price) FROM price_store
        WHERE {USABLE} AND date BETWEEN '2025-05-17' AND '2028-05-15' AND category_id IS NOT NULL GROUP BY ALL""").fetchall()
    facts = [f for f in facts if weights.get(f[0], 0) > 0]
    items, months = sorted({f[:2] for f in facts}), sorted({f[2] for f in facts})
    counted = defaultdict(int)
    for f in facts:
        counted[f[0], f[2]] += 1
    matrix, right = np.zeros((len(facts), len(items) + len(months))), np.zeros(len(facts))
    places = {x: i for i, x in enumerate([*items, *months])}
    for row, (category, product, month, price) in enumerate(facts):
        root = math.sqrt(weights[category] / counted[category, month])
        matrix[row, places[category, product]] = matrix[row, places[month]] = root
        right[row] = root * math.log(price)
    effects = np.linalg.lstsq(matrix, right, rcond=None)[0][len(items) :]
    got = {r[0]: r[1:] for r in _rows(price_analysis.cpi_month_effects(spark, data_dir(folder)))}
    assert sorted(got) == months
    for month, effect in zip(months, effects):
        assert got[month][0] == sum(f[2] == month for f in facts)
        assert got[month][1] is None or math.isclose(got[month][1], 100 * math.exp(effect - effects[0]), rel_tol=1e-7)


def test_unlinked_months_have_no_effect():
    # Two items, one in months 0 and 1, one in months 2 and 3.
    matrix = np.zeros((4, 4))
    for a, b in ((0, 1), (2, 3)):
        matrix[[a, b], [a, b]], matrix[[a, b], [b, a]] = 0.5, -0.5
    assert series_math.month_effects(matrix, np.array([-0.5, 0.5, 0, 0]), 0) == {0: 0.0, 1: 1.0}


@pytest.mark.parametrize("folder", FOLDERS)
def test_prices_in_force_equal_expansion(spark, folder):
    want = duck(data_dir(folder)).sql(f"""
        WITH obs AS (SELECT category_id, product_id, date, avg(price) price FROM price_store WHERE {USABLE} GROUP BY ALL),
        spans AS (SELECT *, lead(date, 1, DATE '2100-01-01') OVER (PARTITION BY category_id, product_id ORDER BY date) until FROM obs),
        days AS (SELECT unnest(generate_series(DATE '2025-05-17', DATE '2028-05-15', INTERVAL 1 DAY))::DATE AS day)
        SELECT day, category_id, count(*), avg(price) FROM days JOIN spans ON day >= date AND day < until GROUP BY ALL""").fetchall()
    assert_same_rows(_rows(price_analysis.category_prices_in_force(spark, data_dir(folder))), want, folder)


def test_pruning_changes_no_segment():
    random = np.random.default_rng(8)
    for n in range(1, 60):
        values = np.repeat(random.normal(0, 1, 6), 10)[:n] + random.normal(0, 0.2, n)
        penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
        assert series_math.best_segments(values, penalty) == series_math.best_segments(values, penalty, prune=False)
    assert series_math.best_segments(np.ones(30), 0.0) == [0]
    assert series_math.best_segments(np.repeat([0.0, 5.0, 1.0], 20) + np.tile([0.1, -0.1], 30), 1.0) == [0, 20, 40]


@pytest.mark.parametrize("folder", FOLDERS)
def test_breaks_cover_every_observed_date(spark, folder):
    want = dict(duck(data_dir(folder)).sql(f"SELECT category_id, count(DISTINCT date) FROM price_store WHERE {USABLE} AND category_id IS NOT NULL GROUP BY 1").fetchall())
    found = defaultdict(list)
    for r in price_analysis.category_price_breaks(spark, data_dir(folder)).collect():
        found[r.category_id].append(r)
    assert {c: sum(r.days for r in rows) for c, rows in found.items()} == want
    for rows in found.values():
        rows.sort(key=lambda r: r.first_date)
        assert all(a.first_date <= a.last_date < b.first_date for a, b in zip(rows, rows[1:]))


def test_samples_estimate_totals(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    sums = dict(con.sql(f"SELECT category_id, sum(price) FROM price_store WHERE {USABLE} GROUP BY 1").fetchall())
    counts = dict(con.sql(f"SELECT category_id, count(*) FROM price_store WHERE {USABLE} GROUP BY 1").fetchall())
    part = con.sql(f"SELECT sum(price) FROM price_store WHERE {USABLE} AND month(date) = 3").fetchall()[0][0]
    guesses = []
    for seed in range(8):
        drawn = price_analysis.price_sample(spark, folder, size=20, seed=seed).collect()
        number, total = defaultdict(int), defaultdict(float)
        for r in drawn:
            number[r.category_id] += 1
            total[r.category_id] += r.estimate
            assert r.estimate >= r.price
        assert number == {c: min(n, 20) for c, n in counts.items()}
        assert all(math.isclose(total[c], sums[c]) for c, n in counts.items() if n <= 20)
        assert abs(sum(total.values()) / sum(sums.values()) - 1) < 0.1
        guesses.append(sum(r.estimate for r in drawn if r.date.month == 3))
    assert abs(np.mean(guesses) / part - 1) < 0.15
    again = price_analysis.price_sample(spark, folder, size=20, seed=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, drawn))


@pytest.mark.parametrize("folder", FOLDERS)
def test_vintages_equal_the_index_of_what_was_known(spark, folder):
    prices, categories = (read_table(spark, data_dir(folder), t) for t in ("price_store", "category_tree"))
    found = defaultdict(list)
    for vintage, *row in _rows(price_analysis.cpi_vintages(spark, data_dir(folder))):
        found[vintage].append(tuple(row))
    assert_same_rows(found[max(found)], _rows(cpi.cpi_monthly(spark, data_dir(folder))), "latest")
    for vintage in sorted(found)[::12]:
        next_month = (vintage + dt.timedelta(days=32)).replace(day=1)
        known = prices.where(f"loaded_at < TIMESTAMP_NTZ '{next_month} 00:00:00'")
        assert_same_rows(found[vintage], _rows(cpi.index_series(known, categories, "month")), str(vintage))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bands_equal_replicas_made_row_by_row(spark, folder, monkeypatch):
    monkeypatch.setattr(price_analysis, "PRODUCTS_AT_ONCE", 3)
    n = 12
    prices, categories = (read_table(spark, data_dir(folder), t) for t in ("price_store", "category_tree"))
    got = {r[0]: r[1:] for r in _rows(price_analysis.cpi_confidence_bands(spark, data_dir(folder), n_replicas=n, seed=5))}
    hashes = prices.select("product_id", price_analysis.F.xxhash64("product_id", price_analysis.F.lit(5)).alias("h")).distinct().collect()
    times = replicas.draws(np.array([r.h for r in hashes]), n).astype(int)
    found = defaultdict(list)
    for replica in range(n):
        copies = spark.createDataFrame([(r.product_id, int(k)) for r, k in zip(hashes, times[:, replica]) if k], "product_id string, k int")
        drawn = prices.join(copies, "product_id").selectExpr("*", "explode(sequence(1, k)) AS copy")
        for month, value, _ in _rows(cpi.series_from_terms(cpi.single_pass_terms(drawn, categories, "month"), "month")):
            if value is not None:
                found[month].append(value)
    want = {month: value for month, value, _ in _rows(cpi.cpi_monthly(spark, data_dir(folder)))}
    assert set(got) == set(want)
    for month, (value, lower, upper) in got.items():
        assert math.isclose(value, want[month])
        assert np.allclose([lower, upper], np.percentile(found[month], [2.5, 97.5]))


def test_draws_are_poisson():
    times = replicas.draws(np.arange(2000), 500)
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.01
    assert abs(np.corrcoef(times[:200])[np.triu_indices(200, 1)].mean()) < 0.01


def test_common_words_alone_bring_no_names_together(spark):
    # Made-up names: all share a word, and one in five the size, but no two are alike.
    names = [(f"{i:03d}", [f"brand{i}", f"{i % 5}kg", "offer"]) for i in range(300)]
    sets = spark.createDataFrame(names, "id string, words array<string>")
    assert matching.candidate_pairs(sets, (2, 3)).count() == 0


@pytest.mark.parametrize("share", [(1, 3), (2, 5), (3, 5), (4, 5)])
def test_similar_sets_equal_all_pairs(spark, share):
    # Made-up sets of two to nine letters.
    draw = random.Random(7)
    sets = sorted({tuple(sorted(draw.sample("abcdefghijk", draw.randint(2, 9)))) for _ in range(250)})
    rows = [(f"{i:03d}", list(words)) for i, words in enumerate(sets)]
    want = [(a, b) for a, u in rows for b, v in rows if a < b and share[1] * len({*u} & {*v}) >= share[0] * len({*u} | {*v})]
    got = matching.similar_sets(spark.createDataFrame(rows, "id string, words array<string>"), share)
    assert_same_rows(_rows(got), want)
