"""tillroll: multi-shop, multi-currency retail KPIs on Spark.

The package reads raw order, advertising-cost, shop-register and exchange-rate
tables, cleanses them into typed tables, converts money to euro and computes
revenue and cost KPIs plus a family of reports, audits and streaming jobs.
Every job is a composition of DataFrame operations so Catalyst plans it and
the work scales with the cluster.

Layout:

* ``functions`` - Column-level parsing and classification rules.
* ``sources``   - readers for raw tables, XLSX workbooks and rate responses.
* ``operators`` - reusable DataFrame steps: cleansing, joins, conversion,
  de-duplication, sketches.
* ``plans``     - the KPI jobs, reports and audits, each taking
  ``(spark, root)`` where ``root`` is the folder holding the raw tables.
* ``streaming`` - Structured Streaming variants of the loading jobs.
* ``sinks``     - staged-table and result writers.
"""

from tillroll.policy import AS_WRITTEN, CORRECTED, Policy

__all__ = ["AS_WRITTEN", "CORRECTED", "Policy"]
