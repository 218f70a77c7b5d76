"""Five-stage pipeline from raw documents to a packed training sequence layout.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Null or empty text gets no special handling: the first such row is retained and packed as a
single EOS token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from eventferry.llm import plans
from eventferry.llm.exact_dedup import drop_copies
from eventferry.llm.jaccard_join import JaccardJoin
from eventferry.sources import folders
from eventferry.sources.dataset import Dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the dataset's labels and drop the documents it flags as toxic."""
    dataset = Dataset(spark, sf_dir)
    model = plans.train_toxicity_model(
        dataset.table("documents"), dataset.table("labels")
    )
    return model.drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the first occurrence."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with ``[SECRET]``. No documents are dropped."""
    redacted_df = plans.train_secret_scanner(docs).redact(docs)
    redacted_length = when(col("text").contains("[SECRET]"), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return plans.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output for the next stage."""
    docs = Dataset(spark, sf_dir).table("documents")
    staging_dir = folders.scratch(spark, "pipeline")
    for name, stage in STAGES:
        with folders.scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
