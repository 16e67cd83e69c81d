"""Named jobs that apply the corpus operators to whole tables in a folder of ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.llm.benchmarks import benchmark_matches
from transitnet.llm.fingerprints import add_fingerprints, add_next, build_lexicon, likeness
from transitnet.llm.fill_in_middle import fill_in_middle, restore_text
from transitnet.llm.language import fit_language_model, identify_language
from transitnet.llm.lexical_search import search_documents
from transitnet.llm.near_duplicates import near_duplicates
from transitnet.llm.pages import extract_pages
from transitnet.llm.packing import pack_documents
from transitnet.llm.personal_data import BASE_KINDS, find_personal_data
from transitnet.llm.repeats import remove_repeats
from transitnet.llm.samples import bounded_sample
from transitnet.llm.sharding import assign_shards
from transitnet.llm.shared_passages import remove_shared_passages
from transitnet.llm.toxicity import MAX_TRAINING_ROWS, ToxicityModel, fit_toxicity, score_toxicity
from transitnet.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(128)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, for writing the corpus in parts of equal size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return assign_shards(docs, "doc_id", SHARDS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(kinds):
        own = F.filter("spans", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("spans")
        return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"),
        listed(()).alias("spans"),
    )


def _fold(folds: int):
    """Which of ``folds`` equal parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = fit_language_model(docs.where(~held_out))
    named = identify_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Word scores learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where((_fold(5) != 0) & F.col("toxic").isNotNull())
    # The labels are cut to the size of the training sample first, so that they can go to the texts.
    sample = F.broadcast(bounded_sample(labels, MAX_TRAINING_ROWS))
    return fit_toxicity(docs.join(sample, "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the decision at one half."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each pair."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, to see how well they hold.

    The edited copy ends in the start of the next document, by falling id, in place of its own second half.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = build_lexicon(docs)
    own = add_fingerprints(docs, lexicon, {"text": "fingerprint"})
    paired = add_next(own, "doc_id", {"text": "next_text", "fingerprint": "next_fingerprint"})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half)))
    return add_fingerprints(edited, lexicon, {"edited": "edited_fingerprint"}).select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_pages(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to passages of earlier documents, and a digest of the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_shared_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest in wording to every benchmark item, to see what a model may have read of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return search_documents(docs, read_table(spark, tables_dir, "benchmark"))


def middle_filling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of both directions."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
