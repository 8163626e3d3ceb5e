"""Jobs that apply each operator to the `documents`, `labels`, `embeddings` or `pages` tables in an input directory.

The classifiers train on an 80% split of the documents and flag the rest as `held_out`, so that predictions can
be evaluated against unseen labels. If `model_dir` is set, the first run saves its model there, and later runs
load it to score their documents without needing labels.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    floor,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    transform,
)

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.llm import (
    bpe,
    language_id,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    sharding,
    syncmers,
    toxicity,
)
from chartverse.llm.collocations import mine_collocations
from chartverse.llm.documents import (
    is_held_out,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from chartverse.llm.exact_dedup import DigestIndex
from chartverse.llm.expressions import literal_array
from chartverse.llm.html_extraction import TemplateRule, extract_main_text
from chartverse.llm.training import SampleBound, load_or_fit_model
from chartverse.llm.whitening import quantised, squared_deviation, whiten_embeddings
from chartverse.scratch import new_folder

__all__ = [
    "document_fingerprints",
    "document_languages",
    "exact_duplicates",
    "near_duplicates",
    "page_texts",
    "phrase_collocations",
    "quality_scores",
    "secret_spans",
    "shard_manifest",
    "source_mix",
    "token_round_trip",
    "toxicity_scores",
    "whitened_embeddings",
]

SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def resolve_vocabulary(tokenizer_file: str = "") -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_file` if given, otherwise from the default tokenizer in `TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).filter(~is_held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    model_dir: str = "",
    sample_rows: int = SampleBound.max_rows,
    sample_bytes: int = SampleBound.max_bytes,
) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    docs = read_documents(spark, data_dir)
    limits = SampleBound(sample_rows, sample_bytes)

    def fit() -> toxicity.ToxicityModel:
        return toxicity.fit_toxicity(
            docs, _read_training_labels(spark, data_dir), bound=limits
        )

    model = (
        load_or_fit_model(spark, model_dir, toxicity.ToxicityModel, fit, **vars(limits))
        if model_dir
        else fit()
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(threshold), "offending"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    model_dir: str = "",
    sample_rows: int = SampleBound.max_rows,
    sample_bytes: int = SampleBound.max_bytes,
) -> DataFrame:
    """Score every document for quality based on its words, structure and recorded length."""
    docs = read_documents(spark, data_dir)
    limits = SampleBound(sample_rows, sample_bytes)

    def fit() -> quality.QualityModel:
        return quality.fit_quality(
            docs,
            _read_training_labels(spark, data_dir),
            metadata=["n_chars"],
            bound=limits,
        )

    model = (
        load_or_fit_model(spark, model_dir, quality.QualityModel, fit, **vars(limits))
        if model_dir
        else fit()
    )
    return quality.score_quality(docs, model).select(*_prediction_columns(threshold))


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str = "",
    sample_rows: int = SampleBound.max_rows,
    sample_bytes: int = SampleBound.max_bytes,
) -> DataFrame:
    """Predict the language of every document, with a calibrated probability."""
    docs = read_documents(spark, data_dir)
    limits = SampleBound(sample_rows, sample_bytes)

    def fit() -> language_id.LanguageModel:
        return language_id.fit_language_id(docs.filter(~is_held_out()), bound=limits)

    model = (
        load_or_fit_model(
            spark, model_dir, language_id.LanguageModel, fit, **vars(limits)
        )
        if model_dir
        else fit()
    )
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, index_dir: str = ""
) -> DataFrame:
    """Find exact duplicate documents, ignoring whitespace.

    If `index_dir` is set, documents are also checked against all earlier runs and indexed for later ones.
    """
    with DigestIndex(spark, index_dir or new_folder(spark, "digest-index")) as index:
        decisions = index.add(read_documents(spark, data_dir))
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and keep the first of each group."""
    return near_dedup.near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=shingle_words,
        threshold=threshold,
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many times to sample each document, weighting the sources in order by the repeating cycle 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        docs, weights, share=share, max_copies=max_copies, seed=seed
    )
    return mix.report().select("doc_id", *mixing.MIX_COLUMNS)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = ""
) -> DataFrame:
    """Encode and decode every document, returning its token count and checksums of the token IDs and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_vocabulary(tokenizer_file), packed=True
    ).select(
        "doc_id",
        floor(length("token_ids") / 4).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, k: int = 8, s: int = 2
) -> DataFrame:
    """Return each document's syncmer anchors and the fingerprint derived from them."""
    fingerprinted = syncmers.fingerprint_documents(
        read_documents(spark, data_dir), syncmers.SyncmerScheme(k, s)
    )
    return fingerprinted.select("doc_id", "fingerprint", "anchors")


def shard_manifest(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24, shards_dir: str = ""
) -> DataFrame:
    """Assign each document a slot in one of `n_shards` shards balanced by bytes, and write them if `shards_dir` is set.

    `law` is the balancing metric. `grown_shard` is null because adding a shard shifts every boundary.
    """
    docs = read_documents(spark, data_dir)
    plan = sharding.plan_shards(docs, n_shards)
    if shards_dir:
        plan.write(docs, shards_dir)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.manifest().select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.5,
    samples: str = "",
    model_dir: str = "",
    sample_bytes: int = secret_scan.SAMPLE_BYTES,
) -> DataFrame:
    """List the likely credentials in each document as kind:start:end and count the rule-based matches.

    The model is trained on `samples`, a Parquet table of `token` and `is_random`. If omitted, samples are
    generated from about `sample_bytes` of the documents.
    """
    docs = read_documents(spark, data_dir)

    def fit() -> secret_scan.RandomnessModel:
        if samples:
            return secret_scan.fit_randomness(
                spark.read.schema(secret_scan.SAMPLES_SCHEMA).parquet(samples)
            )
        return secret_scan.fit_randomness(
            secret_scan.bootstrap_samples(docs, sample_bytes=sample_bytes)
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    model_class = secret_scan.RandomnessModel
    model = (
        load_or_fit_model(spark, model_dir, model_class, fit, sample_bytes=sample_bytes)
        if model_dir
        else fit()
    )
    return secret_scan.find_secrets(docs, model, min_score=min_score).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    top_k: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
) -> DataFrame:
    """Rank the most cohesive frequent phrases (collocations) in each language."""
    return mine_collocations(
        read_documents(spark, data_dir),
        top_k=top_k,
        min_count=min_count,
        max_words=max_words,
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    n_components: int = 8,
    scale: int = 1024,
    offset: int = 100_000,
    count_copies: bool = True,
) -> DataFrame:
    """Quantise and whiten every embedding, returning one row per component with fit diagnostics.

    `deviation` is the squared distance from the mean times n squared, `explained` is the component's explained
    variance ratio, and `identity_error` measures how far the output covariance is from the identity matrix.
    """
    vectors = read_embeddings(spark, data_dir).withColumn(
        "embedding", quantised("embedding", scale, offset)
    )
    result = whiten_embeddings(
        vectors,
        n_components=n_components,
        count_copies=count_copies,
        deviation=squared_deviation,
    )
    return result.rows.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(result.model.moments.n).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        literal_array(result.model.explained, "double")[col("pos")].alias("explained"),
        lit(result.identity_error()).alias("identity_error"),
    )


def page_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pages: int = TemplateRule.min_pages,
    min_share: float = TemplateRule.min_share,
    prose_share: float = TemplateRule.prose_share,
) -> DataFrame:
    """Extract the main text of every web page, removing site template boilerplate."""
    texts = extract_main_text(
        read_pages(spark, data_dir), TemplateRule(min_pages, min_share, prose_share)
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )
