"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the output of the previous stage, and the directory of corpus tables.
All stages but the last preserve the input columns, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, struct

from haulwatch.llm import bpe, jaccard, mixing, secret_scan, toxicity
from haulwatch.llm.corpus import CorpusFolder, standard_recipe, standard_tokenizer
from haulwatch.llm.frames import temp_column_name
from haulwatch.session import releasing_shuffles, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop toxic documents. Null and empty texts are kept."""
    corpus = CorpusFolder(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(corpus.table("documents"), corpus.training_labels())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    scanned = secret_scan.redact_secrets(
        docs.select(struct("*").alias("document"), "text")
    )
    document = (
        col("document")
        .withField("text", coalesce("redacted", "document.text"))
        .withField("n_chars", coalesce(length("redacted"), "document.n_chars"))
    )
    return scanned.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture, with one row per sampled document per epoch. Texts with no words are dropped."""
    document_col = temp_column_name()
    return mixing.mix(
        docs.withColumn(document_col, struct("*")), standard_recipe()
    ).select(f"{document_col}.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids and a hash of the decoded text. Null texts produce no tokens."""
    encoded = bpe.encode_and_decode(docs, standard_tokenizer())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = CorpusFolder(spark, sf_dir).table("documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
