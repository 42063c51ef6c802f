"""DataFrame -> DataFrame operators of the shop analytics.

Every operator is a plain function over DataFrames. Grouping keys, thresholds,
window sizes and lifetimes are arguments whose defaults are the shop's
settings. The same functions run on batch tables and, where Spark allows, on
streaming DataFrames.
"""
