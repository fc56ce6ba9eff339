"""disputelens: Spark-native analytics for yearly records of disputes between pairs of states.

The package loads the raw dispute, trade, alliance and spending tables,
translates state codes into country codes, cleans the disputes, computes the
dashboard's figures, joins the sources, finds networks of rivals and allies,
streams new rows in, and profiles any table, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
