"""A training corpus from raw documents, in stages that each read what the one before wrote.

``run`` applies them to the ``documents`` table: toxic documents go, one document of each
group of near duplicates stays, documents that quote benchmark items go, personal values
become pseudonyms, and what is left is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilqc.llm import decontaminate, ngram_join, pieces, pseudonyms, toxicity
from vigilqc.llm.storage import corpus_table, written

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", ngram_join.one_of_each_component),
    ("decontamination", decontaminate.without_benchmark),
    ("pseudonyms", pseudonyms.private_values_replaced),
    ("tokens", pieces.tokenized_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the finished corpus; every stage's result is written to the shared folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
