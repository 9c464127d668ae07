"""talentflow: recruiting-data analytics on Apache Spark.

Raw exports of an applicant-tracking system (job postings, candidates,
education, applications and status events) are landed as bronze tables,
cleaned into silver tables and modelled into a star schema with
time-to-hire metrics, data-quality checks, upserts and streaming ingest.
Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
