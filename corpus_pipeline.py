"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, documents, root) and returns a DataFrame; `run` writes
it as Parquet to the shared checkpoint folder and hands it to the next stage.
`root` is the folder of the tables documents and labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.line_duplicates import remove_repeated_lines
from crawlframes.llm.near_duplicates import near_duplicates
from crawlframes.llm.packing import pack_pieces, read_ranks, tokenize_pieces
from crawlframes.llm.quality import fit_rules, judge_quality
from crawlframes.llm.shared import Scratch, read_table
from crawlframes.llm.source_mix import mix_sources


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base test or a rule learned from the quality labels."""
    judged, verdict = judge_quality(documents, fit_rules(documents, read_table(spark, root, "labels")))
    return judged.where(f"{verdict}.kept").drop(verdict)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Remove lines that an earlier line repeats, and documents of which nothing is left."""
    shorter = remove_repeated_lines(documents, removed_column="removed_lines")
    removed = F.col(next(c for c in shorter.columns if c not in documents.columns))
    return (shorter.where(removed.isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(removed.isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
            .select(*documents.columns))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return documents.join(near_duplicates(documents).where("not kept").select("doc_id"), "doc_id", "left_anti").select(
        *documents.columns)


def mix_by_source(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Give the documents places, in a last column, by which every stretch follows the sources' target weights."""
    return mix_sources(documents)[0]


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048, which follow the order of the mix.

    Short stretches are packed by themselves, so that pieces stay near their places.
    """
    slot = F.col(f"{documents.columns[-1]}.slot")
    pieces = tokenize_pieces(documents, read_ranks(), position=slot)
    return pack_pieces(pieces, group_rows=2000, position_column="position").drop("position")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    scratch = Scratch(spark, "corpus-pipeline")
    found = read_table(spark, root, "documents")
    for name, stage in STAGES:
        found = scratch.save(stage(spark, found, root), name.replace(" ", "-"))
    return found
