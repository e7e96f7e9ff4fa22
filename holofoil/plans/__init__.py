"""End-to-end jobs over the landed tables.

Every public job takes ``(spark, root)``, where ``root`` is the folder that
holds the landed tables, and returns a lazy DataFrame.
"""
