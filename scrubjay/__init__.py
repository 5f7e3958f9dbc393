"""scrubjay: profile, clean and query a user-account store with Spark.

The store holds five related tables (``auth``, ``users``, ``user_roles``,
``user_divisions``, ``user_logs``).  The package offers

* ``functions``: the validation rules and value normalisers as ``Column``
  expressions (e-mail and phone patterns, blank test, birth-date range);
* ``operators``: generic DataFrame operators (keep-oldest deduplication,
  dangling-reference removal, sequential id assignment, column statistics);
* ``plans``: the account jobs built from them (quality reports, the ordered
  cleaning pipeline, user lookups, the whole ETL job);
* ``sources``: typed reads of the tables, JDBC, backups, versioned publishing,
  lookup layouts and statistics tables;
* ``streaming``: Structured Streaming versions of the log cleaning, log
  counting, quality monitor and log appending jobs;
* ``jobs``: one ``(spark, root)`` entry point per job, reading the tables from
  a folder.
"""

from scrubjay.schemas import TABLE_NAMES, Tables

__all__ = ["TABLE_NAMES", "Tables"]
