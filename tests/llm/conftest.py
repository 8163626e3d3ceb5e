from collections.abc import Iterator

import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions, since these tests run jobs with many stages on tiny tables."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
