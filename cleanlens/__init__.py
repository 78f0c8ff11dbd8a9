"""cleanlens: data cleaning and exploratory analysis on Spark DataFrames.

The package has two layers:

* reusable operators that work on any DataFrame (``sources``, ``functions``,
  ``operators``), written with Spark's built-in expressions so that every step
  stays inside the JVM and Catalyst can push filters and prune columns;
* named analyses (``plans``) that load one of the supported datasets (taxi
  trips, tool-adoption survey, patient records, flights, restaurant orders,
  daily weather), clean it and answer a fixed list of questions, each answer
  being a DataFrame; ``streaming`` holds the incremental and streaming jobs.
"""

__version__ = "0.1.0"
