"""marquee: film catalog and rating analytics on Apache Spark.

The package cleans a raw film catalog, builds per-title rating statistics
through raw, processed and gold layers, reports genre frequencies, and answers
"most recent titles of a genre" and "random highly rated title" lookups, one
at a time or for a whole table of logged requests.  Every transformation is a
DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
