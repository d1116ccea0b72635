"""rosterstar: Spark jobs that turn a normalised personnel star into analysis-ready tables.

Sources snapshot tables over JDBC or from files, operators flatten the star and
check it, sinks write CSV zones and a year-partitioned published table, plans
hold the end-to-end jobs and reports, and streaming handles landed extracts.
"""

__all__ = ["specs"]
