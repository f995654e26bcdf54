"""Builders for small corpus operator test inputs. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from haulwatch.session import create_local_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_NAMES = """
    id key row size score label digest bands block document epoch draw identity name_0 budget clauses secrets
    redacted token_ids n_tokens decoded doc host path vector rank part parts position members _salt _row a.b
""".split()


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(spark, texts):
    return create_local_frame(
        spark,
        [
            (doc_id, text, "en", "a", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_frame(spark, rows, "vec_id long, embedding array<double>")
    )


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)
