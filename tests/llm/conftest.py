import pytest


@pytest.fixture(autouse=True)
def few_partitions_and_checked_plans(configure, scalable_plans):
    configure({"spark.sql.shuffle.partitions": "3"})
