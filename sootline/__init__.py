"""sootline: Spark jobs for hourly air-quality readings from a network of monitoring stations.

The package ingests raw feed responses (XML) and landed hourly CSV files, keeps a
measurement table of 29 text columns exactly as the feed sends them, and turns it
into regional averages, trends, station rankings, grade distributions, data-quality
reports and pollutant correlations. Everything is expressed with DataFrames, Spark
SQL functions and Structured Streaming so that it scales with the cluster.
"""

__version__ = "0.1.0"
