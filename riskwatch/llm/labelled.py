"""Labelled documents for fitting classifiers, and the fold kept back from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
MOST_LABELLED = 8_000


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept back from fitting: a third, by its id. A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> list[tuple[str, int]]:
    """At most ``most`` texts with their label, outside the fold kept back, spread evenly by a hash of the id.

    An id with several labels counts with the largest; rows without an id or
    a label are left out.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id")).limit(most)
    chosen = documents.sparkSession.createDataFrame(chosen.collect(), "doc_id long, label int")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).limit(most)
    return [(row.text or "", row.label) for row in rows.select("text", "label").toLocalIterator()]
