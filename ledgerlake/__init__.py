"""ledgerlake: portfolio analytics as Spark DataFrame jobs.

From holdings lots, daily price bars, a security master and ESG scores the
library computes position values, weights, exposures, ESG scores, returns,
return attribution, risk statistics and a small star schema, and publishes
them as bronze/silver/gold tables.  Every calculation is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop session or a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
