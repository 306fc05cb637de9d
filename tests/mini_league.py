"""A small hand-checkable league: four clubs, six players, a few seasons and matches.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from touchline.sources import schemas
from touchline.sources.league import League

D = dt.date.fromisoformat

TEAM = [(1, "Ashford", 1900, "Ash Park"), (2, "Brook", 1950, "Brook Lane"), (3, "Cliff", 2000, "Cliff Road"), (4, "Dale", 2020, "Dale Field")]
PLAYER = [
    (1, "Ana", "ES", "Forward", D("2000-12-15")),
    (2, "Bo", "SE", "Midfielder", D("1996-02-29")),
    (3, "Cy", "GB", "Defender", D("1990-06-01")),
    (4, "Di", "IT", "Goalkeeper", D("2003-12-01")),
    (5, "Ed", "FR", "Midfielder", D("2002-01-10")),
    (6, "Flo", "DE", "Midfielder", D("1999-05-05")),
]
CONTRACT = [
    (1, 1, 1, Decimal(1000), D("2019-01-01"), D("2021-12-31")),
    (2, 1, 2, Decimal(20000), D("2022-01-01"), D("2026-12-31")),
    (3, 2, 1, Decimal(5000), D("2018-07-01"), D("2021-06-30")),
    (4, 2, 1, Decimal(15000), D("2021-07-01"), D("2025-01-31")),
    (5, 3, 2, Decimal(8000), D("2021-03-01"), D("2024-02-28")),
    (6, 5, 3, Decimal(3000), D("2022-01-01"), D("2024-12-01")),
    (7, 6, 1, Decimal(4000), D("2023-07-01"), D("2026-06-30")),
]
PERFORMANCE = [
    (1, 2023, 10, 5, 2, 0, 1, 1, 0),
    (1, 2024, 20, 10, 10, 0, 2, 2, 1),
    (2, 2023, 10, 1, 5, 0, 10, 0, 0),
    (2, 2024, 20, 2, 5, 0, 20, 3, 0),
    (3, 2024, 10, 0, None, 0, 30, 4, 1),
    (4, 2024, 0, 0, 0, 0, 0, 0, 0),
    (6, 2024, 10, 0, 9, 0, 0, 0, 0),
]
MATCH_HEADER = [(1, D("2023-03-01")), (2, D("2024-03-01")), (3, D("2024-04-01")), (4, D("2024-05-01")), (5, D("2023-04-01")), (6, D("2023-05-01"))]
MATCH_TEAM = [
    (1, 2023, 1, 2, 2, 0, 1),
    (2, 2024, 2, 1, 3, 1, 2),
    (3, 2024, 1, 2, 1, 1, 0),
    (4, 2024, 1, 2, 0, 1, 2),
    (5, 2023, 3, 1, 0, 2, 1),
    (6, 2023, 3, 1, 1, 4, 1),
]
OFFER = [(1, 3, "Ashford", Decimal(9000)), (2, 3, "Cliff", Decimal(9500)), (3, 2, "Dale", Decimal(16000)), (4, 4, "Brook", Decimal(500))]
TRANSFER = [(1, 1, 2, D("2021-12-15"), Decimal(20000))]
PLAYER_LOGIN = [(i, f"P{i}") for i in range(1, 7)]
TEAM_LOGIN = [(i, f"T{i}") for i in range(1, 5)]

ROWS = {
    "team": TEAM, "team_login": TEAM_LOGIN, "player": PLAYER, "player_login": PLAYER_LOGIN, "contract": CONTRACT,
    "transfer": TRANSFER, "performance": PERFORMANCE, "offer": OFFER, "match_header": MATCH_HEADER, "match_team": MATCH_TEAM,
}


def mini_league(spark: SparkSession, **overrides) -> League:
    rows = {**ROWS, **overrides}
    return League(**{name: spark.createDataFrame(rows[name], schemas.LEAGUE_TABLES[name]) for name in schemas.LEAGUE_TABLES})


def forms(spark: SparkSession, rows: list[tuple[int, str, dict]]):
    """Form log rows from (request_id, form, fields); the submission time is made up."""
    out = []
    for request_id, form, fields in rows:
        struct = "removal" if form.endswith("_removal") else form
        record = {"request_id": request_id, "form": form, "submitted_at": dt.datetime(2024, 11, 1) + dt.timedelta(minutes=request_id)}
        for key in schemas.FORM_FIELDS:
            record[key] = None
        record[struct] = {f: fields.get(f) for f in schemas.FORM_FIELDS[struct]}
        out.append(record)
    return spark.createDataFrame(out, schemas.FORM_REQUEST)


def stat_lines(spark: SparkSession, rows: list[tuple]):
    """Stat-line rows from (request_id, player_id, goals, assists, saves, tackles, yellow, red) texts."""
    out = [(r[0], dt.datetime(2024, 11, 1) + dt.timedelta(minutes=r[0]), *r[1:]) for r in rows]
    return spark.createDataFrame(out, schemas.STAT_LINE)
