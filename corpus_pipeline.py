"""From raw documents to packed training sequences.

``run`` identifies languages and drops texts without any, keeps one document of
each group of near duplicates, replaces personal data by its kind, mixes the
sources to their target weights, and packs the tokens. Each stage takes all the
documents that the one before it kept, and its result is stored before the next
one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import language, mixing, near_duplicates, packing, personal_data
from shopstream.llm.batches import read_table
from shopstream.sources.staging import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents in no language go.

    Without labelled text to learn from, no document can be judged and all stay.
    """
    model = language.learn_languages(docs, F.lit(True))
    if not model.languages:
        return docs
    return (docs.withColumn("lang", language.language_of(docs, model))
            .where(F.col("lang") != language.UNDETERMINED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Addresses and numbers of persons become placeholders."""
    return _counted(personal_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out so that each source gets its share."""
    return _counted(mixing.repeat_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their place in sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
