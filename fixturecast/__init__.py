"""fixturecast: head-to-head contest analytics on Spark.

Results of many independent competitions ("leagues") go in; clean contests,
point-in-time features, Elo ratings, calibrated outcome models, fixture
predictions, standings, seeded brackets and advancement probabilities come out.
Every operator is a function from DataFrames to a DataFrame and stays lazy.
"""

import sys

from pyspark import cloudpickle

# Python functions that run in tasks (the Elo fold, the name-key UDF) are
# shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "tables"]
