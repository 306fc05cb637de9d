"""Form validation against reference SQL run by DuckDB."""

import unicodedata

import pytest

from touchline import jobs
from touchline.functions.text import strip_ws
from touchline.plans import validation
from touchline.sources.league import read_stat_lines
from tests.compare import assert_same_rows

CASES = [
    ("validate_players", validation.VALIDATE_PLAYERS_SQL),
    ("validate_teams", validation.VALIDATE_TEAMS_SQL),
    ("validate_matches", validation.VALIDATE_MATCHES_SQL),
    ("validate_stat_lines", validation.VALIDATE_STAT_LINES_SQL),
    ("validate_offers", validation.VALIDATE_OFFERS_SQL),
    ("check_request_ids", validation.CHECK_REQUEST_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, duck, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_odd, sql)


def test_strip_removes_every_unicode_white_space_and_nothing_else(spark):
    white = [c for c in map(chr, range(0x10000)) if c in "\t\n\x0b\f\r\x85" or unicodedata.category(c) in ("Zs", "Zl", "Zp")]
    # Made up: the zero-width space and the file separator are no white space.
    cases = [(f"{c}a{c}b{c}{c}", f"a{c}b") for c in white] + [("".join(white), ""), ("", ""), (None, None), ("​a\x1c", "​a\x1c"), (" é𝄞 ", "é𝄞")]
    rows = spark.createDataFrame(cases, "text string, wanted string").select(strip_ws("text").alias("got"), "wanted").collect()
    assert [r for r in rows if r.got != r.wanted] == []


def test_stat_line_fields_are_stripped_once(spark, sf0001):
    """However many rules read a field, its text is cleaned a single time per line."""
    checked = validation.validate_stat_lines(read_stat_lines(spark, sf0001))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1 + len(validation.LINE_COUNTERS) and "regexp_replace" not in plan
