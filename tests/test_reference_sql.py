"""Every query with reference SQL gives the same rows as the SQL, at sf0.01 and on odd rows."""

import os

import pytest

from starmart.plans.reference_sql import available, reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.queries import JOBS

SCALES = ["sf0.01", "odd"]


def _source(data_dir, scale):
    return os.path.join(data_dir, scale)


def test_every_reference_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, name, scale):
    source = _source(data_dir, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    got = rows_of_spark(JOBS[name](spark, source))
    want = rows_of_duck(duck(source), reference_sql(name))
    if got != want:
        pytest.fail(diff(got, want), pytrace=False)
