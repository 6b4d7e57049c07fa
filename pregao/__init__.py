"""pregao: public-procurement contract analytics on Spark.

The package turns paged contract records, month by month, into a cleaned
silver table, a star schema (one fact table and five dimensions), data
quality reports, validation verdicts and spending analytics. Every job is
a function from DataFrames to a lazy DataFrame, so Catalyst plans the work
and Spark distributes it.
"""

__version__ = "0.1.0"
