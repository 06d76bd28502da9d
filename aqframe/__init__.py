"""aqframe: daily air-quality and weather analytics on Spark DataFrames.

The library turns raw station-day deliveries into clean series, summaries,
driver statistics, forecasts and model scores.  Every operator is a
``DataFrame -> DataFrame`` function that runs over all stations at once;
the named jobs in :mod:`aqframe.plans.jobs` wire them to stored tables.
"""

__version__ = "0.1.0"
