"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again before the next, so a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.llm.lines import drop_repeated_lines
from chaintally.llm.mixing import take_mix
from chaintally.llm.near_copies import drop_near_copies
from chaintally.llm.packing import pack_mix
from chaintally.llm.quality import keep_good
from chaintally.llm.tables import read, stored

#: Name and function of (spark, docs, folder) of every stage; all but the last return the columns of documents.
STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mix", take_mix),
    ("pack", pack_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns where each piece of text stands in the sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
