"""DataFrame operators used to build the features.

They assume heavy skew: one user, device or value can account for a third of all rows. Log rows are
therefore pre-aggregated map-side and shuffled on keys that include the value or the day. Rows are
partitioned by user alone only once the row count per user is bounded by the number of dates.
"""
