"""The corpus pipeline: raw documents to token ids in training order.

Quality filter, near-duplicate removal, redaction of secrets, mixing of the sources and
BPE encoding. Each stage is written as Parquet and read again by the next one, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ventamart.llm.corpus import read_table
from ventamart.llm.credentials import redact_documents
from ventamart.llm.encoding import encode_documents
from ventamart.llm.mixture import lay_out_training_run
from ventamart.llm.quality import keep_good_documents
from ventamart.llm.simhash import keep_one_of_each_group
from ventamart.session import new_work_location

#: Name and function of each stage. A function takes (spark, docs, sf_dir), where sf_dir
#: holds the corpus tables, and returns the documents for the next stage.
STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", redact_documents),
    ("mixing sources to target weights", lay_out_training_run),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; tables go to the shared folder."""
    folder = new_work_location(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
