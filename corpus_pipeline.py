"""From raw documents to mixed token sequences, in stages that are each stored.

Every stage works on all that the one before it kept. The first four return the columns of the
``documents`` table; the last one returns the tokens. Columns beyond those are passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.bpe import add_tokens
from stocktake.llm.language import fit_dictionaries, language_classifier
from stocktake.llm.mixing import mix_sources, tempered_weights
from stocktake.llm.near_duplicates import mark_possible, near_duplicates
from stocktake.llm.personal_data import mask_personal_data
from stocktake.llm.storage import Scratch
from stocktake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is unsure, among them those without a letter."""
    classify = language_classifier(fit_dictionaries(docs))
    return docs.where(classify(docs["text"])["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    found = Scratch(docs, "kept-documents").keep(near_duplicates(docs).groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    # only texts that may have to go are joined with what was found; most stay where they are
    text_key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key"))
    marked = mark_possible(named, found.where("not kept or n > 1"))
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key"))
    same_row = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_key") == F.col("dropped_key"))
    # no anti join: Spark would run it before the filter, over all texts
    unsure = marked.where("possible").join(dropped, same_row, "left").where("dropped_key is null").select("row.*").dropDuplicates(["doc_id", "text"])
    return marked.where("not possible").select("row.*").unionAll(unsure)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    found = mask_personal_data(docs)
    changed = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return found.select(*(changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order all documents so that each stretch holds the sources by their target weights."""
    return mix_sources(docs, tempered_weights(docs)).orderBy("slot").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, little-endian unsigned 32-bit, and the text that they decode to.

    Stored tables don't keep the order of their rows. ``slot`` is each document's place in the
    mixture; rows are stored by it, and sorting by it restores the mixture.
    """
    mixture = mix_sources(docs, tempered_weights(docs)).orderBy("slot")
    tokens = add_tokens(mixture.select("row.doc_id", "row.lang", "row.source", "row.text", "slot"), "word_bpe_49k.json")
    return tokens.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored in the shared folder before the next."""
    docs = read_table(spark, data_dir, "documents")
    scratch = Scratch(docs, "corpus")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
