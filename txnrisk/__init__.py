"""txnrisk: Spark-native building blocks for rare-event (card fraud) analytics.

The package turns a raw card-payment feed into clean current transactions,
model features, leak-free training sets, fitted MLlib classifiers and
evaluation tables (confusion counts, exact AUC, threshold sweeps, costs),
plus streaming jobs that keep those tables current.  Every operator takes
and returns Spark DataFrames; nothing of input size is collected.

Layout:
  sources/    declared schemas, table readers and writers (CSV, JSON, run log)
  functions/  column expressions (hashing, time parsing, normalisation, ratios)
  operators/  DataFrame operators (versions, cleaning, features, sampling,
              evaluation, ordered prefix sums, models, tuning)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs over the same feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
