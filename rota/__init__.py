"""rota: recurring-task and account-activity data jobs on Spark.

The package answers, for every account at once, what a small task-tracking web
application answers for one request at a time: which tasks are due, what a batch
of task and account commands does to the store, which session a request belongs
to, and whether the store's tables keep their constraints.

Layout:

- ``sources``: table schemas, readers and snapshot writers.
- ``functions``: column expressions (labels, strict parsers, date arithmetic).
- ``operators``: DataFrame-to-DataFrame jobs, one module per area.
- ``plans``: ready-to-run jobs that read a folder of tables and call operators.
- ``streaming``: Structured Streaming forms of the incremental jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
