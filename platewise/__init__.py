"""platewise: restaurant review analytics on Spark.

Flattens restaurant inspection documents into time-sliced reviews, ranks
cuisines by net points per review (keeping those with at least the mean
number of reviews and a small share of negative ones), and consolidates
per-batch results into a numbered series.  The same ranking runs over a
whole table, over each step of a stream and over tumbling or sliding
windows of steps.
"""
