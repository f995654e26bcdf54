"""Access to a folder of corpus tables, with default settings for the built-in queries and the pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, when

from haulwatch.errors import SetupError
from haulwatch.llm.bpe import Tokenizer
from haulwatch.llm.mixing import Level, Recipe

TOKENIZER_FILE = "word_bpe_49k.json"
# The sources in each curated domain. All other sources default to the "web" domain.
CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "reference": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.25, "reference": 0.15}
LANGUAGE_WEIGHTS = {"en": 3.0}


@dataclass(frozen=True)
class CorpusFolder:
    """A folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
        return self.spark.read.parquet(f"{str(self.path).rstrip('/')}/{name}.parquet")

    def training_labels(self) -> DataFrame:
        """Return the labels for classifier training, excluding the holdout set."""
        return self.table("labels").filter(~is_held_out())


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Test whether a document is in the 20% holdout set reserved for measuring accuracy."""
    return in_fold(5, 0)


def standard_recipe() -> Recipe:
    """Build a corpus-sized mixture by domain, language and source, sampling each document at most twice."""
    domain = lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return Recipe(
        [
            Level(domain, DOMAIN_WEIGHTS),
            Level("lang", LANGUAGE_WEIGHTS),
            Level("source"),
        ],
        max_epochs=2,
    )


def standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
