"""From raw documents to token ids for training, in five stages.

Each stage works on all that the one before kept. Its result is written as Parquet and read
again, so a lost executor costs a few tasks and a stopped run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe import with_token_ids
from tidewater.llm.language import keep_identified
from tidewater.llm.mixing import keep_mixed
from tidewater.llm.repeats import keep_first_passages
from tidewater.llm.simhash import keep_first_copies
from tidewater.llm.staging import stage
from tidewater.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_first_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    return keep_first_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards flatter shares of sources, languages and topics."""
    return keep_mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return with_token_ids(docs)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
