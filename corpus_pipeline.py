"""From raw documents to token ids: quality, repeated lines, near-duplicates, benchmark leaks, encoding.

Each stage takes the documents that the stage before it kept, as a table with the columns of
``documents``, and decides on all of them. Rows without an id pass the filters unchanged, since no
decision can name them; the quality and benchmark stages keep or drop rows that share an id together.
Further columns are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.llm.bpe import encode_texts
from bizframes.llm.decontamination import benchmark_matches
from bizframes.llm.line_dedup import LineIndex
from bizframes.llm.ngram_join import ngram_components
from bizframes.llm.quality import quality_model, score_quality
from bizframes.session import stage
from bizframes.sources.tables import load_table

# Documents of a lower quality score go.
ACCEPTED_FROM = 0.7


def own_columns(docs: DataFrame) -> list:
    """All columns of ``docs``, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``unwanted``."""
    return docs.join(unwanted.select("doc_id").distinct(), "doc_id", "left_anti").select(*own_columns(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled documents among them.

    All documents stay when there are too few labels to learn from.
    """
    statistics, model = quality_model(docs, load_table(spark, tables_dir, "labels"))
    return without(docs, score_quality(statistics, model).where(F.col("score") < ACCEPTED_FROM)) if model.fitted else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that at least three share, except where the newest holds them."""
    packed = docs.select("doc_id", "text", F.struct(*own_columns(docs.drop("text"))).alias("row"))
    cleaned = LineIndex(spark).insert(packed).clean(packed)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by similarity 0.8 of five-word shingles.

    Rows are told apart by a number of their own, so rows that share an id are decided on one by one.
    """
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*own_columns(docs)).alias("doc")), "numbered-documents")
    named = numbered.where("doc.doc_id is not null").select("row", "doc.doc_id", "doc.text")
    groups = stage(ngram_components(named, width=5, percent=80, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
                   .join(named.select("row", "doc_id"), "row"), "near-duplicate-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return numbered.join(groups.join(first, "row", "left_anti").select("row"), "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, benchmark_matches(docs, load_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every document left."""
    return encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus; every stage's result is written to the shared folder and read back."""
    docs = load_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
