"""repopulse: source-repository activity analytics on Apache Spark.

Landed HTTP responses of a code host's REST API are resolved, extracted and
merged by key into three raw tables (repositories, commits, issues); staging
views and a star schema are rebuilt from them, checked for quality and
freshness, and queried by dashboard cards and analyses.  Every step is a
DataFrame function so that Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
