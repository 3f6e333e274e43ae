"""Citations by the operator of the time, metrics as known on past dates, near addresses, and the pattern index."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from carelens.jobs import records
from carelens.operators.matching import chain_pattern_matches
from carelens.operators.near_text import near_addresses, near_pairs
from carelens.operators.snapshots import CCN
from carelens.plans import financials
from carelens.plans.known_metrics import company_metrics_as_known
from carelens.plans.operator_times import citations_by_operator_at_time


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        above, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def test_citations_stay_with_the_operator_of_the_time(spark):
    # Made-up facilities: one changes from OAK to ELM, one becomes independent, one has no snapshots.
    snapshots = spark.createDataFrame(
        [("1", "2025-01-01", " Oak "), ("1", "2025-03-01", "OAK"), ("1", "2025-05-01", "Elm"), ("2", "2025-03-01", "Elm"), ("2", "2025-05-01", "")],
        f"{CCN} string, snapshot_date string, chain_name string",
    ).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    surveys = [("1", "2020-01-01", "G"), ("1", "2025-04-30", "B"), ("1", "2025-05-01", "L"), ("1", None, "C"), ("2", "2025-04-01", "J"), ("9", "2025-04-01", "A")]
    records_ = spark.createDataFrame(surveys, f"{CCN} string, survey_date string, scope_severity_code string")
    found = citations_by_operator_at_time(records_.withColumn("survey_date", F.col("survey_date").cast("date")), snapshots)
    assert {tuple(row) for row in found.collect()} == {("OAK", 3, 1, 0), ("ELM", 2, 2, 3), (None, 1, 0, 1)}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_metrics_as_known_equal_the_metrics_of_the_facts_filed_by_then(spark, data_root, table_set):
    facts = spark.read.parquet(os.path.join(data_root, table_set, "facts.parquet")).cache()
    known = {(row.ticker, row.known_on): row[2:] for row in records.company_metrics_as_known(spark, os.path.join(data_root, table_set)).collect()}
    filed = {tuple(row) for row in facts.select("ticker", "filed").distinct().collect()}
    assert known.keys() == filed
    dates = sorted({date for _, date in filed})
    for date in (dates[len(dates) // 3], dates[-1]):
        then = facts.where(F.col("filed") <= F.lit(date))
        wanted = financials.size_metrics(then).select("ticker", "total_assets_b", "ttm_revenue_m")
        for metrics, name in ((financials.growth_metrics, "yoy_growth"), (financials.profitability_metrics, "net_margin"), (financials.leverage_metrics, "debt_to_equity")):
            wanted = wanted.join(metrics(then).select("ticker", name), "ticker", "left")
        for ticker, *values in wanted.collect():
            newest = max(d for t, d in filed if t == ticker and d <= date)
            assert known[ticker, newest] == tuple(value if value is None else pytest.approx(value) for value in values)


def test_an_amended_value_counts_from_its_own_date(spark):
    # Made-up filings of one company; the second changes the value of the first, the third adds an older period.
    rows = [("2024-03-31", "2024-05-01", 10), ("2024-03-31", "2024-08-01", 12), ("2023-12-31", "2024-09-01", 99), ("2024-03-31", "2024-05-01", 10)]
    facts = spark.createDataFrame(
        [("A", "Assets", dt.date.fromisoformat(end), dt.date.fromisoformat(filed), Decimal(value) * 10**9, "FY") for end, filed, value in rows],
        "ticker string, tag string, `end` date, filed date, val decimal(28,6), fp string",
    )
    for name, kind in (("start", "date"), ("accn", "string"), ("fy", "int"), ("form", "string"), ("frame", "string")):
        facts = facts.withColumn(name, F.lit(None).cast(kind))
    assert [row.total_assets_b for row in company_metrics_as_known(facts).orderBy("known_on").collect()] == [10.0, 12.0, 12.0]


def test_near_texts_are_found_with_their_distance(spark):
    """Against all pairs: texts of any length with up to seven planted errors, repeated texts and empty ones."""
    rng = random.Random(2)

    def typo(text: str) -> str:
        at = rng.randint(0, len(text))
        return text[:at] + rng.choice(["", "X", "7 "]) + text[at + rng.randint(0, 1) :]

    texts = ["".join(rng.choices("ABCDEF 0123", k=rng.choice([4, 12, 18, 30, 45]))) for _ in range(60)] + ["", "AB", "AAAAAAAAAAAAAAAAAAAAAAAA"]
    near = []
    for text in texts:
        for _ in range(rng.randint(0, 7)):
            text = typo(text)
        near.append(text)
    left, right = (spark.createDataFrame(list(enumerate(side)), "id long, text string") for side in (texts, near))
    found = [tuple(row) for row in near_pairs(left, right, 5).collect()]
    wanted = {(i, j, edits(a, b)) for i, a in enumerate(texts) for j, b in enumerate(near) if edits(a, b) <= 5}
    assert set(found) == wanted and len(found) == len(wanted)


def test_near_addresses_are_found_with_their_distance(spark):
    """Against all pairs: made-up addresses in few streets and cities, with up to six errors or parts left out."""
    rng = random.Random(5)

    def address() -> str:
        number, zip_code = rng.choice(["7", "41", "", "85951", "12345"]), rng.choice(["46790", "46791", "", "0467"])
        return " ".join(filter(None, [number, rng.choice(["ELM", "OAK", "5TH"]), rng.choice(["PINEHAVEN", "PINEHILL", ""]), zip_code]))

    def with_typos(text: str) -> str:
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(text))
            kind = "0123456789" if text[at : at + 1].isdigit() else "ABCDE"
            text = text[:at] + rng.choice(["", rng.choice(kind)]) + text[at + rng.randint(0, 1) :]
        return text

    texts = sorted({address() for _ in range(80)})
    near = sorted({with_typos(text) for text in texts})
    left, right = (spark.createDataFrame([(text,) for text in side], "text string") for side in (texts, near))
    found = [tuple(row) for row in near_addresses(left, right, 5).collect()]
    wanted = {(a, b, edits(a, b)) for a in texts for b in near if edits(a, b) <= 5}
    assert len(wanted) > 100 and len(found) == len(set(found))
    assert set(found) <= wanted and len(found) >= 0.99 * len(wanted)


def test_indexed_patterns_reach_the_same_names(spark):
    """Fixed parts, optional and repeated characters, groups, classes, escapes, and patterns shorter than the index needs."""
    names = ["OAK HILL CARE", "Oak Hil", "oakk hill", "ELM", "EL", "The (Elm)", "A+B", "ÉLAN CARE\nGROUP", ""]
    patterns = ["oak", "OAKK? HILL", "oak+ hill", "elm*", "el", "", "(oak|elm)", "[eé]l", r"a\+b", "^elm$", "care.group", "hill? ", "OA{1,2}K", "xyz", "élan", "ca?re$"]
    regexes = spark.createDataFrame([("A", p, p.upper()) for p in patterns], "reit_owner string, pattern string, regex string")
    found = chain_pattern_matches(spark.createDataFrame([(n,) for n in names * 2], "chain_name string"), regexes).collect()
    wanted = {(p, n) for p in patterns for n in names if re.search(p.upper(), n.upper())}
    assert {(row.pattern, row.chain_name) for row in found} == wanted and len(found) == len(wanted)
