"""Held-out accuracy of the daily applications forecast."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starmart.plans import warehouse, warehouse_analytics as wa


def test_forecast_beats_naive_baselines_on_held_out_weeks(spark, data_dir):
    wh = warehouse.current_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    cutoff = (dt.date(2022, 6, 30) - dt.date(2000, 1, 1)).days + 1
    horizon = 28
    fc = wa.applications_forecast(wh, horizon_days=horizon, cutoff=cutoff)
    actual = (wh.table("ft_applicants").where(F.col("dateid").between(cutoff + 1, cutoff + horizon))
              .join(wh.table("dt_company").select("companyid", "sector"), "companyid")
              .join(wh.table("dt_date").select("dateid", "day_date"), "dateid")
              .groupBy("sector", "day_date").agg(F.count("*").alias("actual")))
    # Naive baseline: each held-out day repeats the same weekday of the last known week.
    last_week = (wh.table("ft_applicants").where(F.col("dateid").between(cutoff - 6, cutoff))
                 .join(wh.table("dt_company").select("companyid", "sector"), "companyid")
                 .groupBy("sector", F.pmod("dateid", F.lit(7)).alias("dow")).agg(F.count("*").alias("naive")))
    j = (fc.join(actual, ["sector", "day_date"], "left")
         .withColumn("dow", F.pmod(F.datediff(F.to_date("day_date"), F.lit(dt.date(2000, 1, 1))) + 1, F.lit(7)))
         .join(last_week, ["sector", "dow"], "left").fillna(0, ["actual", "naive"]).collect())
    assert len(j) == len({r.sector for r in j}) * horizon
    mae = sum(abs(r.forecast - r.actual) for r in j) / len(j)
    zero = sum(r.actual for r in j) / len(j)
    naive = sum(abs(r.naive - r.actual) for r in j) / len(j)
    total_f, total_a = sum(r.forecast for r in j), sum(r.actual for r in j)
    assert mae < zero and mae < naive, (mae, zero, naive)
    assert abs(total_f - total_a) <= 0.5 * total_a, (total_f, total_a)
