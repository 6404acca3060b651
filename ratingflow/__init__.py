"""ratingflow: ratings analytics and additive rating-prediction models on Spark.

The library loads user-item rating histories and a film catalog, derives title,
time and genre features, profiles the data with exact and approximate summaries,
draws reproducible stratified hold-outs, and fits sequential additive bias models
(global mean plus item, user, age, week and genre effects, optionally shrunk).
Every step is a DataFrame transformation that Catalyst plans and Spark executes.

Layout:

- ``functions``: column expressions (validity rules, title parsing, UTC time
  buckets, genre handling, draw hashes, histogram bins).
- ``operators``: DataFrame-in, DataFrame-out building blocks (features, splits,
  effect models, nearest-key join, tuning, profiles, histograms, quality checks).
- ``sources``: typed table loading with schema checks, raw text drops, the rating
  feed, catalog upserts and history appends.
- ``plans``: whole jobs taking ``(spark, tables_dir)``; each returns a DataFrame.
- ``streaming``: Structured Streaming jobs over the rating feed.
"""

__version__ = "0.1.0"
