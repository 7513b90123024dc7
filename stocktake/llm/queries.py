"""Each corpus operator over its whole table, with the settings used in production.

Every function takes the Spark session and a folder that holds the tables as Parquet, and
returns one row for each row of its table. Digest columns stand for long values (token ids,
spans), so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm import language
from stocktake.llm.bpe import add_tokens
from stocktake.llm.chats import canonical_turns, format_chats, read_chats
from stocktake.llm.domain_scores import score_likeness
from stocktake.llm.embeddings import near_embeddings
from stocktake.llm.fill_in_middle import fill_in_middle, restore_texts
from stocktake.llm.mixing import mix_sources, tempered_weights
from stocktake.llm.near_duplicates import near_duplicates
from stocktake.llm.personal_data import KINDS, find_personal_data
from stocktake.llm.quality import judge_quality
from stocktake.llm.storage import Scratch
from stocktake.llm.url_rules import JUNK_PATTERNS, Rule, filter_urls
from stocktake.llm.vector_codes import compress_vectors
from stocktake.llm.warc import read_archives, write_archives
from stocktake.sources.tables import read_table
from stocktake.sources.workspace import new_run_dir

#: Parts of the web that are wanted or not, whatever else an address holds.
SITE_RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by document id) that nothing is learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    classify = language.language_classifier(language.fit_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), classify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and the one to keep of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = add_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return docs.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the plain patterns find, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seeds = "filter(spans, s -> s.seed)"
    return found.select(
        "row.doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.seed and s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(listed(seeds)).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
        F.expr("cast(size(filter(spans, s -> not s.seed)) as bigint)").alias("n_discovered"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixture = mix_sources(docs, tempered_weights(docs))
    return mixture.select("row.doc_id", "row.source", F.length("row.text").alias("n_chars"), "block", "release", "due", "slot")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules first and junk patterns otherwise."""
    return filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES + JUNK_PATTERNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder, and report each record as read back."""
    index = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return read_archives(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, and whether rules and perplexity keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return score_likeness(read_table(spark, data_dir, "documents"), good)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one to keep of each."""
    return near_embeddings(read_table(spark, data_dir, "embeddings"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded = compress_vectors(vectors)
    codes = Scratch(vectors, "vector-codes").keep(coded.rows.select("row.vec_id", "row.label", "code", "error"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    codebooks = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(codebooks).alias("codebooks_sha256"))


def middles_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and arranged for filling in the middle, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return restore_texts(arranged).select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What reading back every formatted conversation gives: its turns, and the text that is learned."""
    read = read_chats(format_chats(canonical_turns(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
