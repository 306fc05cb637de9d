"""Report statements with positional parameters bound as values.

Tables are passed to ``spark.sql`` as DataFrame arguments and values as
``?`` markers, so nothing a user types is ever spliced into the statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.league import League


def parameterized_query(spark: SparkSession, statement: str, args: list, **tables: DataFrame) -> DataFrame:
    """Run ``statement`` with ``?`` markers bound to ``args`` and ``{name}`` placeholders bound to ``tables``."""
    return spark.sql(statement, args=list(args), **tables)


# Squad size and mean calendar age per club over contracts active on a day,
# for players of one position.
ACTIVE_SQUAD_STATEMENT = """
SELECT c.team_id, t.name AS team_name, COUNT(*) AS contracts, COUNT(DISTINCT c.player_id) AS players,
       AVG(year(?) - year(p.dob)) AS mean_age
FROM {contract} c JOIN {player} p ON p.player_id = c.player_id JOIN {team} t ON t.team_id = c.team_id
WHERE c.start_date <= ? AND c.end_date >= ? AND p.position = ?
GROUP BY c.team_id, t.name
"""


def active_squads(spark: SparkSession, lg: League, day: dt.date = dt.date(2024, 12, 2), position: str = "Midfielder") -> DataFrame:
    """Active squads of one position on ``day``, through the parameterised statement."""
    return parameterized_query(
        spark, ACTIVE_SQUAD_STATEMENT, [day, day, day, position], contract=lg.contract, player=lg.player, team=lg.team
    )


ACTIVE_SQUADS_SQL = """
SELECT c.team_id, t.name AS team_name, COUNT(*) AS contracts, COUNT(DISTINCT c.player_id) AS players,
       AVG(2024 - year(p.dob)) AS mean_age
FROM contract c JOIN player p ON p.player_id = c.player_id JOIN team t ON t.team_id = c.team_id
WHERE c.start_date <= DATE '2024-12-02' AND c.end_date >= DATE '2024-12-02' AND p.position = 'Midfielder'
GROUP BY c.team_id, t.name
"""
