"""starmart: dimensional modelling on Spark.

Turns nested job-posting records into a star schema (calendar, company and
advert dimensions with checksum natural keys and dense surrogate keys, and an
applications fact), loads it to Parquet or a JDBC database, and runs reports,
audits, incremental loads and streaming jobs over it. Every step is a
DataFrame plan; no data rows pass through Python on the driver.
"""

__version__ = "0.1.0"
