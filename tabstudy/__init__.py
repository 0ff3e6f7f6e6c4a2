"""tabstudy: classification studies on large tables, built on Spark DataFrames and MLlib.

The library cleans and profiles a wide fact table, builds numeric, categorical and text
features, explores them with PCA and k-means, tunes decision trees, random forests,
boosted trees and perceptrons, measures which feature groups matter, and explains fitted
trees as queryable rule tables.  Every step takes and returns DataFrames.

Layout:
  sources/    landed-file parsing, table reads, schema checks, trial-table and model I/O
  functions/  column expressions (durations, hashing splits, metrics)
  operators/  DataFrame -> DataFrame steps (versions, cleaning, categories, features,
              scaling, clustering, models, tuning, explanation, profiling, text)
  plans/      end-to-end jobs and the named queries built from the operators
  streaming/  Structured Streaming ingestion of landed files
"""

__version__ = "0.1.0"
