"""Every part file of a stored table must have the declared columns."""

import pytest

from touchline.sources import schemas
from touchline.sources.league import SchemaMismatch, check_schema


def test_a_column_missing_from_one_part_file_is_an_error(spark, tmp_path):
    # Club rows made up for the test; every other column is NULL.
    schema = schemas.ALL_TABLES["team"]
    first, *others = schema.fieldNames()
    clubs = spark.createDataFrame([(k, *[None] * len(others)) for k in (1, 2)], schema).coalesce(1)
    path = f"{tmp_path}/team.parquet"
    clubs.write.parquet(path)
    clubs.write.mode("append").parquet(path)
    check_schema(spark, str(tmp_path), "team")
    clubs.drop(others[-1]).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=f"missing column {others[-1]}"):
        check_schema(spark, str(tmp_path), "team")
