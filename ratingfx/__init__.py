"""ratingfx: rating analytics and additive effect models on Spark.

The library reads user-item ratings and a film catalogue, derives genre,
release-year and age features, makes exact seeded hold-out splits, profiles
the data and fits, tunes and compares additive effect models (a global mean
plus optionally penalised item, user, genre, year and age effects) by RMSE.

Everything is expressed with DataFrame operations so that Catalyst plans the
work and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
