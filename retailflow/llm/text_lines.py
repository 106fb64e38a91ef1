"""Lines of documents, and texts without chosen lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from retailflow.llm.working import stored, unused_name
from retailflow.operators.joins import broadcast_if_small


def without_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """The documents with some \\n-separated lines taken out of their texts.

    `lines` holds doc_id and removed (array of line numbers from 0), one row per
    document that loses lines.  All other documents and columns stay as they are.
    """
    name = unused_name(documents, "removed")
    removed = broadcast_if_small(stored(lines.select("doc_id", F.col("removed").alias(name)), "removed_lines"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(name, i)), "\n")
    return (documents.join(removed, "doc_id", "left")
            .withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(left))
            .select(documents.columns))
