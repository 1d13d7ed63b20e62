"""waitwise: monthly waiting-list analytics on Spark.

Loads monthly release files whose headers drift over time, cleans suppressed
counts, tracks provider successions, measures performance against the
18-week standard, scores and ranks providers by risk, estimates months to
target, forecasts many series at once and publishes report views.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
