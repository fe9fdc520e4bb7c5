"""Results do not change with the session time zone or ANSI mode."""

import os

import pytest

from starmart.plans import feed, postings_analytics as pa, warehouse
from tests.compare import rows_of_spark

JOBS = [warehouse.staged_applications, pa.epoch_text_days, pa.advert_first_last_application_report,
        feed.advert_state_as_of]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_zone_and_ansi(spark, data_dir, job):
    source = os.path.join(data_dir, "sf0.01")
    base = rows_of_spark(job(spark, source))
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        for zone, ansi in (("America/Los_Angeles", "false"), ("Asia/Kolkata", "true")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert rows_of_spark(job(spark, source)) == base, (zone, ansi)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
