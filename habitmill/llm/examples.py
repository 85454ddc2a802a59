"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from habitmill.llm.staging import required_partitions, materialize

EXAMPLES_PER_TASK = 4000


def sample_labelled_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict]:
    """Return a sample of distinct ``(text, label)`` rows and the row count per label.

    ``texts`` has columns (id, text) and ``labels`` has columns (id, label). At most
    ``max_examples`` rows are sampled from ``labels`` by id hash, then broadcast to avoid shuffling
    the corpus. Rows with a null id or label are dropped, null texts are treated as empty, and texts
    are deduplicated per label.
    """
    sampled_labels = labels.toDF("id", "label").dropna().distinct()
    sampled_labels = sampled_labels.orderBy(xxhash64("id"), "label").limit(max_examples)
    labelled_texts = texts.toDF("id", "text").join(broadcast(sampled_labels), "id")
    examples = materialize(
        labelled_texts.select("text", "label").fillna({"text": ""}).distinct(),
        "examples",
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    return (
        examples.coalesce(
            required_partitions(sum(label_counts.values()), EXAMPLES_PER_TASK)
        ),
        label_counts,
    )
