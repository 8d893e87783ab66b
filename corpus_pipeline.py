"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result as Parquet in the shared folder and reads it back, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.language import without_unknown_language
from reelstar.llm.mixing import mix_sources
from reelstar.llm.personal_data import mask_personal_data
from reelstar.llm.pieces import encode_and_decode
from reelstar.llm.shingle_join import one_of_each_group
from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in an identified language."""
    return without_unknown_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 % alike."""
    return one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data masked; n_chars follows the text."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until sources meet their target weights, in random order."""
    return mix_sources(docs)


def encoded_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("identified languages", identified_languages),
    ("without near duplicates", without_near_duplicates),
    ("without personal data", without_personal_data),
    ("mixed sources", mixed_sources),
    ("encoded pieces", encoded_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs, out = read_table(spark, f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{out}/{k}")
    return docs
