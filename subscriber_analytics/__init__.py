"""Subscriber analytics on Spark: ingest, monthly reports, number consolidation and location traces.

``functions`` holds Column expressions for the feeds' text rules, ``sources``
reading and writing, ``operators`` DataFrame-to-DataFrame steps, ``plans`` the
reports and the runnable jobs, ``streaming`` the continuous jobs.
"""
