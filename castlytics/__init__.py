"""castlytics: live-streaming platform analytics as Spark DataFrame jobs.

Operators are pure functions from DataFrames to a DataFrame, grouped by
subject (revenue, streamers, engagement, experiments, enrichment, sampling,
data quality).  ``castlytics.plans`` wires them to stored tables and runs the
multi-stage jobs; ``castlytics.streaming`` keeps totals current from
streamed facts.
"""

__version__ = "0.3.0"
