"""shelfline: a retail lakehouse on stock Apache Spark.

Raw point-of-sale files, product and customer exports, order and inventory
messages and the pipeline's own run logs are landed (bronze), cleaned under
named quality rules (silver), kept as type-2 history and published as a star
schema (gold) that answers margin, growth, regional and stock questions.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own relational operators; only the sources and sinks touch storage.
"""

__version__ = "0.1.0"
