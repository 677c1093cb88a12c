"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept: documents of poor quality go, one document of
each group of near copies stays, passages that earlier documents hold are cut out, personal
data gets surrogates, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terracluster.llm.packing import pack_stage
from terracluster.llm.quality_votes import keep_good_documents
from terracluster.llm.repeats import cut_repeated_passages
from terracluster.llm.shingle_join import keep_one_of_each_group
from terracluster.llm.surrogates import hide_personal_data
from terracluster.llm.tables import stored

STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the whole ``documents`` table, stage by stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
