"""Entry points that run each corpus operator with its production settings, as functions of (spark, data_dir).

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from gavel.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secrets,
    toxicity,
    urls,
)
from gavel.llm.expressions import is_held_out
from gavel.llm.minhash import MinHash
from gavel.llm.token_counts import BytePairVocabulary, count_tokens

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOKEN_LIMIT = 512
MIX_CONFIG = mixing.MixConfig(
    mixing.weight_round_robin(3, 1, 2), scale=1.5, max_epochs=2
)
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the dataset's labels, holding out one third."""
    labels = read(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"), TOXICITY_FOLDS)
    )
    return toxicity.train(read(spark, data_dir, "documents"), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and their ids and word edits."""
    docs = read(spark, data_dir, "documents")
    leaks = decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        expr("sort_array(collect_set(struct(item_id, edits))) AS found")
    )
    descriptions = "transform(found, leak -> concat('item ', leak.item_id, ' with ', leak.edits, ' edits'))"
    joined = docs.select("doc_id").join(leaks_by_doc, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "found IS NOT NULL AS contaminated",
        "bigint(zeroifnull(array_size(found))) AS n_items",
        f"array_join({descriptions}, ', ') AS leaks",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match with its family and Dice coefficient (or nulls), and all matches."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"get(licenses, 0).{name} AS {name}"
            for name in ("license", "family", "dice")
        ),
        "array_join(licenses.license, ',') AS licenses",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    scored = toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    held_out = is_held_out(col("doc_id"), TOXICITY_FOLDS)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", expr("int(toxic) AS predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block decision, from the rules or else a model trained on seed labels."""
    return urls.classify_urls(
        read(spark, data_dir, "pages"),
        urls.train(urls.create_seed_labels(spark)),
        URL_RULES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words and copies sampled."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over the context limit."""
    vocabulary = BytePairVocabulary.load(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    counts = count_tokens(read(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the fixed-pattern spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secrets.PATTERNS]
    return secrets.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(secrets.CANDIDATE_PATTERN.kind))
        .cast("long")
        .alias("n_random"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under word-count and subword-lattice models trained on an 80% split."""
    docs = read(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"), LANGUAGE_MODEL_FOLDS)
    piece_model = language_model.load_piece_model(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    model = language_model.train(docs.filter(~held_out), piece_model)
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "log_perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count, its duplicate group at 80% similarity, and whether it is kept."""
    return near_duplicates.near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and label model result, always rejecting texts that are too short or repetitive."""
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    return quality.judge_quality(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "quality",
        "array_join(objections, ',') AS objections",
    )
