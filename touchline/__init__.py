"""touchline: football league analytics and batch workflows on Spark DataFrames.

Reports (squads, contracts, valuations, club records and ratings), bulk form
validation and write workflows over the ten league tables, all expressed as
lazy DataFrame plans so Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
