"""pitstop: loyalty and membership analytics for a car-care shop, on Spark.

Members, their cars and a points ledger are plain tables; every change a
front desk can make (register a member, add or delete a car, earn or redeem
points, delete a member, change a setting) arrives as a row of a request log.
The package turns those logs into new tables, outcomes and change events with
DataFrame jobs, and keeps live views current with Structured Streaming.

Layout:
  sources/    table schemas, readers and writers
  functions/  column expressions shared by the jobs (trimming, tiers, formats)
  operators/  DataFrame -> DataFrame building blocks, one module per domain
  plans/      multi-step plans: ordered folds, command batches, change feeds
  streaming/  Structured Streaming versions of the stateful jobs
  jobs.py     one function per job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
