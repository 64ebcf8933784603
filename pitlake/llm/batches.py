"""Arrow batches for tables of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARKS_OWN = "10000"
ROWS = "500"


def for_texts(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's rows per Arrow batch to what fits documents.

    Spark's own size is meant for short rows; as many documents would fill a Python worker's
    memory. A size that the user has chosen stays."""
    conf = docs.sparkSession.conf
    if conf.get(SIZE) == SPARKS_OWN:
        conf.set(SIZE, ROWS)
    return docs
