"""The corpus pipeline: toxic documents out, near copies out, repeated passages cut, the rest packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metraz.llm.batches import read
from metraz.llm.packing import pack_stage
from metraz.llm.simhash import keep_one_per_group
from metraz.llm.substring_dedup import cut_repeats_stage
from metraz.llm.toxicity import drop_toxic_stage
from metraz.sources.tables import new_run_dir, overwrite_table

#: Each stage takes the session, what the stage before kept and the folder of the source tables.
STAGES = [
    ("toxicity", drop_toxic_stage),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeats_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage.

    Of repeated rows, and of null and empty texts, one stays. Rows without id are judged by their text.
    """
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
