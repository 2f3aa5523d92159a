"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder of the other tables) and returns a table, which
is written before the next stage reads it. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featgrid.llm.exact_dedup import exact_stage
from featgrid.llm.files import stored
from featgrid.llm.jaccard_join import near_stage
from featgrid.llm.mixing import mix_stage
from featgrid.llm.packing import packing_stage
from featgrid.llm.quality import quality_stage
from featgrid.llm.text import read_table

STAGES = [
    ("quality rules", quality_stage),
    ("exact copies", exact_stage),
    ("near copies", near_stage),
    ("source mix", mix_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of the folder; the result of the last."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
