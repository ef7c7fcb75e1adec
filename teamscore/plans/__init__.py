"""Batch jobs. Each takes a SparkSession and an archive and returns a DataFrame.

Jobs that publish tables also take an output folder, ``out``. If it is omitted, they publish to a new
scratch folder that exists for the lifetime of the Spark application. Reports that depend on manual
penalties take ``ledger_from``, an output folder whose stored ledger they use as read-only input.
"""
