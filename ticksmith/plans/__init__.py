"""End-to-end jobs: each takes a SparkSession and the folder holding the tables.

Jobs read whole tables through the readers in :mod:`ticksmith.sources` and
return a DataFrame; nothing is collected to the driver.
"""
