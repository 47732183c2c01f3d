"""From raw documents to token ids for training, one stage after another.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet before the next stage reads it, so that a lost executor
costs no more than the running stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.llm import contamination, pieces, secrets, simhash, toxicity
from docfill.session import CheckpointDirMissing, checkpoint_dir
from docfill.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the scores are fitted on all labels."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.with_toxicity(docs, model, name="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = contamination.with_passages(docs, benchmark, name="__passages")
    return found.where(F.size("__passages") == 0).drop("__passages")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.with_piece_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. What the stages hand on is
    kept in a new folder below ``spark.checkpoint.dir``."""
    shared = checkpoint_dir(spark)
    if shared is None:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a shared folder before running the pipeline")
    folder = f"{shared}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
