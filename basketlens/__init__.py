"""basketlens: Spark-native analytics over a shop platform's behaviour log.

The library answers questions about user actions (clicks, cart additions,
purchases and favourites) and user profiles: which items and sellers are hot
on a day, who the buyers are by gender and age band, how clean a log load is,
and how likely a user is to become a repeat buyer of a merchant.

Everything is expressed as DataFrame and ``pyspark.ml`` operations so Catalyst
plans the work and it runs unchanged from a laptop to a large cluster.

Layout:
    sources     table schemas, readers, writers and storage locations
    functions   coded values (actions, age bands, genders) and column helpers
    operators   reusable DataFrame building blocks (filters, cohort joins,
                top-k ranking, mergeable sketches)
    plans       the reports, feature matrices and model jobs
    streaming   running versions of the reports over arriving log rows
"""

__version__ = "0.1.0"
