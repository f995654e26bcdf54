"""Predefined queries over a directory of corpus tables. Each applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, size

from haulwatch.llm import (
    bit_sliced,
    bpe,
    chat,
    hnsw,
    jaccard,
    mixing,
    quality,
    secret_scan,
    toxicity,
)
from haulwatch.llm.corpus import (
    CorpusFolder,
    in_fold,
    is_held_out,
    standard_recipe,
    standard_tokenizer,
)
from haulwatch.llm.katz import KatzModel

# Patterns for stripping non-content HTML elements and comments, then any remaining tags.
_HTML_BOILERPLATE = (
    r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
_TAGS = r"(?:<[^<>]*+>\s*+)++"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so source is used as host and language as path."""
    corpus = CorpusFolder(spark, data_dir)
    classifier = quality.fit_classifier(
        corpus.table("documents"), corpus.training_labels()
    )
    scored = quality.score_quality(
        corpus.table("documents"), classifier, host="source", path="lang"
    )
    return scored.select(
        "doc_id",
        *_prediction_columns(),
        "host",
        "path",
        "text_score",
        "host_score",
        "path_score",
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its text and the priors for its URL's host and section."""
    corpus = CorpusFolder(spark, data_dir)
    classifier = quality.fit_classifier(
        corpus.table("documents"), corpus.training_labels()
    )
    text = regexp_replace(regexp_replace("html", _HTML_BOILERPLATE, ""), _TAGS, "\n")
    host = quality.extract_host("url")
    section = quality.extract_section("url")
    return quality.score_quality(
        corpus.table("pages"), classifier, host, section, "page_id", text
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and abusive clause count."""
    corpus = CorpusFolder(spark, data_dir)
    model = toxicity.fit_toxicity(corpus.table("documents"), corpus.training_labels())
    scored = toxicity.score_toxicity(corpus.table("documents"), model)
    return scored.select(
        "doc_id", *_prediction_columns(), size("clauses").alias("n_clauses")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secret matches, plus the spans of all matches."""
    scanned = secret_scan.scan_secrets(CorpusFolder(spark, data_dir).table("documents"))
    plaintext_secrets = "filter(secrets, secret -> size(secret.encodings) = 0)"
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plaintext_secrets}, secret -> secret.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.DETECTORS
        ),
        f"sha2({_format_matches_sql(plaintext_secrets)}, 256) AS base_sha256",
        f"{_format_matches_sql('secrets')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding among all embeddings."""
    embeddings = CorpusFolder(spark, data_dir).table("embeddings")
    return hnsw.nearest_neighbours(
        hnsw.build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on six of seven corpus folds."""
    docs = CorpusFolder(spark, data_dir).table("documents")
    held_out = in_fold(7, 2)
    model = KatzModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mixture, with one row per document for each epoch in which it is sampled."""
    mixed = mixing.mix(
        CorpusFolder(spark, data_dir).table("documents"), standard_recipe()
    )
    return mixed.select("doc_id", "lang", "source", "epoch", "draw", "tokens_taken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = CorpusFolder(spark, data_dir).table("documents")
    return bpe.encode_and_decode(docs, standard_tokenizer()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the turns and loss mask parsed from the output."""
    return chat.digest_formatted_conversations(chat.format_conversations(turns))


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, ranked by inner product after quantisation."""
    embeddings = CorpusFolder(spark, data_dir).table("embeddings")
    return bit_sliced.top_inner_products(
        bit_sliced.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard.jaccard_join(CorpusFolder(spark, data_dir).table("documents"))


def _format_matches_sql(secrets: str) -> str:
    """Build SQL that formats full matches as comma-separated ``kind:start:end``, sorted by start, then kind."""
    rank = (
        f"array_position(array({', '.join(map(repr, secret_scan.KINDS))}), secret.kind)"
    )
    entry = "concat_ws(':', secret.kind, secret.match_start, secret.end)"
    sortable_entries = f"transform({secrets}, secret -> struct(secret.match_start, {rank} AS rank, secret.end, {entry} AS entry))"
    return f"array_join(sort_array({sortable_entries}).entry, ',')"


def _prediction_columns() -> list[Column]:
    return [
        is_held_out().alias("held_out"),
        col("score"),
        (col("score") >= 0.5).cast("int").alias("predicted"),
    ]
