"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
    when,
)

from clicksieve.llm.corpus import read_documents, read_labels, read_pages
from clicksieve.llm.domains import predict_domain_memberships, fit_domain_classifier
from clicksieve.llm.exact_duplicates import find_exact_duplicate_groups
from clicksieve.llm.main_text import extract_main_text, fit_content_model
from clicksieve.llm.mixing import MixtureConfig, fit_sampling_rates
from clicksieve.llm.near_duplicates import cluster_near_duplicates
from clicksieve.llm.packing import tokenize_and_split, pack_sequences
from clicksieve.llm.page_layouts import generate_synthetic_pages
from clicksieve.llm.repeated_passages import remove_repeated_passages
from clicksieve.llm.token_counts import count_tokens
from clicksieve.llm.tokenizer import TokenizerFile
from clicksieve.llm.toxicity import (
    ClassifierChain,
    fit_classifier_chain,
    with_probabilities,
)
from clicksieve.llm.url_filter import Rule, judge_urls
from clicksieve.operators.skew import join_salted

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# URL keywords that indicate content categories to exclude from a training corpus.
BLOCKED_KEYWORDS_PATTERN = (
    r"(?i)\b(?:adult|bets|betting|casino|escorts?|pills|poker|porn|spam|viagra|xxx)\b"
)

# Target weights of the training mixture: clean text by language, plus junk in any language.
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, "junk": 0.05}
# Smooth the source distribution slightly to downweight dominant sources.
MIXTURE = MixtureConfig(tuple(DOMAIN_WEIGHTS.values()), source_exponent=0.7)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    model = fit_content_model(generate_synthetic_pages(spark))
    texts = extract_main_text(read_pages(spark, data_dir), model)
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    A URL is labelled bad if it contains a blocked keyword. Otherwise, if the last number in its path is the id of a
    labelled document, it is labelled bad when that document is junk or toxic, and good when it is not.
    """
    url_doc_id = regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = read_pages(spark, data_dir).select(
        "page_id", "url", url_doc_id.alias("doc_id")
    )
    labels = (
        read_labels(spark, data_dir)
        .groupBy("doc_id")
        .agg(expr("bool_or(junk OR toxic) AS rated_bad"))
    )
    is_bad = when(col("url").rlike(BLOCKED_KEYWORDS_PATTERN), True).otherwise(
        col("rated_bad")
    )
    return judge_urls(
        join_salted(pages, labels, ["doc_id"], "left").withColumn("bad", is_bad),
        URL_RULES,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per segment with its position, replacing the token ids with their checksum."""
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER, tokenizer_dir)
    segments = tokenize_and_split(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_sequences(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mixture with the target weights."""
    rates = compute_mixture_rates(read_documents(spark, data_dir), data_dir, MIXTURE)
    top_domain = lit(list(DOMAIN_WEIGHTS))[
        expr("int(array_position(posteriors, array_max(posteriors))) - 1")
    ]
    posterior_cols = (
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    )
    return rates.select(
        "doc_id",
        "source",
        top_domain.alias("domain"),
        "n_tokens",
        "rate",
        "copies",
        *posterior_cols,
    )


def compute_mixture_rates(
    documents: DataFrame,
    data_dir: str,
    mixture: MixtureConfig,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute sampling rates for ``documents``, fitting the domain classifier on the labelled data in ``data_dir``."""
    spark = documents.sparkSession
    corpus = read_documents(spark, data_dir)
    labelled_docs = (
        read_labels(spark, data_dir)
        .filter("junk IS NOT NULL")
        .join(corpus.select("doc_id", "lang"), "doc_id")
    )
    labels = labelled_docs.selectExpr("doc_id", "if(junk, 'junk', lang) AS domain")
    classifier = fit_domain_classifier(corpus, labels, list(DOMAIN_WEIGHTS))
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER, tokenizer_dir)
    return fit_sampling_rates(
        predict_domain_memberships(documents, classifier, tokenizer), mixture
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is flagged as ``toxic``."""
    scored = with_probabilities(
        read_documents(spark, data_dir), fit_toxicity_chain(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"p_toxic >= {TOXICITY_THRESHOLD}D AS toxic", "p_toxic", "p_junk"
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on two labels: ``junk`` (such as all-caps text and spam), then ``toxic`` (abuse)."""
    return fit_classifier_chain(
        read_documents(spark, data_dir), read_labels(spark, data_dir), ["junk", "toxic"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        TokenizerFile.read(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )
