"""dugout: feature engineering and predictor analysis on Spark DataFrames.

The package turns per-entity event histories (players and teams across games)
into trailing, career and lag features, joins them into head-to-head matchup
tables, profiles columns, measures association between predictors, ranks
predictors and predictor pairs against a response, and fits and evaluates
classifiers on time-ordered splits.  Every operator is a function from
DataFrames to DataFrames built on the DataFrame, Spark SQL and Spark ML APIs.

Layout:

* ``sources``   -- table, CSV and JDBC readers; table sinks.
* ``functions`` -- column expressions (safe ratios, text cleaning, bins, tails).
* ``operators`` -- generic DataFrame operators (ordered history, profiling,
  association, ranking, screening, distributions, models, evaluation).
* ``plans``     -- runnable jobs over a folder of game and analysis tables.
* ``streaming`` -- incremental versions of batch jobs.
"""

__all__ = ["session"]
