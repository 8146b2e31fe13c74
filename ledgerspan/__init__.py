"""Account lifecycle analytics on Spark.

Turns raw, append-only account logs (creations, closes, reopenings and daily
transaction counts) into analytics tables: staged inputs, an account event
timeline, a Type 2 dimension of open periods, a calendar, daily user metrics,
incremental refreshes that absorb late data, and data-quality checks that
return the offending rows.

Sub-packages:

* ``sources``   - reading declared source columns, writing described,
                  partitioned and keyed tables, upserts.
* ``functions`` - column expressions (UTC dates, surrogate keys, calendar
                  attributes).
* ``operators`` - generic DataFrame operators (dedupe, timelines, SCD2
                  periods, interval coverage, calendars, checks).
* ``plans``     - the account pipeline composed from the operators, and the
                  runnable jobs built on it.
* ``streaming`` - Structured Streaming versions of staging and live counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
