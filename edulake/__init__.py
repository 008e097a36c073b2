"""edulake: the data warehouse and learning-analytics jobs of an online-learning site, on Spark.

Layers follow the usual warehouse split:

* raw logs (JSON lines, typed member rows, a dump of two message topics) are
  loaded into clean, typed tables partitioned by day ``dt`` and site ``dn``;
* dimensions and wide tables join the clean tables;
* reports aggregate the wide tables;
* two Structured Streaming jobs keep per-channel registration counts and
  per-learner accuracy and mastery.

Every job is a function from DataFrames (or a folder of input tables) to a
DataFrame, expressed with the DataFrame API so that Catalyst plans it.
"""

__all__ = ["session", "schemas"]
