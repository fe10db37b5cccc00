"""Change-data-capture analytics for point-of-sale change logs on Spark.

Point-of-sale systems emit INSERT / UPDATE / DELETE change events per sale line
(``transaction_id``), each a full row image with a per-key sequence number
(``op_seq``).  This package resolves such logs to the current state of every
sale, maintains a current-state table from batches or streams, and derives
tumbling-window store metrics, summaries, audits and reports that stay correct
when corrections and voids arrive late or out of order.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, shared by batch jobs and Structured Streaming jobs.
"""

from tillstream.schema import EVENT_COLUMNS, EVENT_SCHEMA, JSON_EVENT_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA", "JSON_EVENT_SCHEMA"]
