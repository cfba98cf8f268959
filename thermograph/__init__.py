"""thermograph: weather-station temperature analytics on Spark.

The library turns raw tab-separated uploads and stored sensor documents into
typed readings and answers yearly questions about them: trusted mean
temperatures, the hottest and coldest stations with or without ties, station
peaks, and related quality reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
