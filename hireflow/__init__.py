"""hireflow: recruitment data jobs on Apache Spark.

Job openings are syndicated to a job board as an XML feed or API payloads and
tracked in a posting ledger; signed webhook deliveries become de-duplicated
applicants; reports summarise applicant sources, weekly trends, top openings
and posting health; A/B tests of job adverts are evaluated with a chi-square
rule; bulk commands update openings with one outcome per command.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and plan the work.
"""

__all__ = ["config", "schemas"]
