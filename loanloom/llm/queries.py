"""Predefined corpus queries that take ``(spark, data_dir)`` and run over a full table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.llm import tables
from loanloom.llm.byte_bpe import ByteBpeTokenizer
from loanloom.llm.exact_dedup import find_exact_duplicates
from loanloom.llm.jaccard_join import find_near_duplicates
from loanloom.llm.language_model import fit_class_model
from loanloom.llm.packing import tokenize_and_split, pack_pieces
from loanloom.llm.quality_classifier import QualityModel, fit_quality
from loanloom.llm.quality_rules import apply_quality_rules
from loanloom.llm.toxicity import ToxicityModel, fit_toxicity
from loanloom.llm.training import in_fold
from loanloom.llm.url_filter import RULE_SCHEMA, apply_url_rules

# Classifiers predict label 1 for scores at or above this threshold.
PREDICTION_THRESHOLD = 0.3
# (number of folds, fold held out from training) for each model.
LANGUAGE_HOLDOUT = (10, 0)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (5, 0)
# Language and source are excluded so that the model cannot penalize them directly.
QUALITY_METADATA = ("floor(log2(n_chars))",)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
DOCUMENT_END_ID = 2

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout."""
    labels = tables.labels(spark, data_dir, "quality").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return fit_quality(tables.read_documents(spark, data_dir), labels, QUALITY_METADATA)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout."""
    labels = tables.labels(spark, data_dir, "toxic").filter(~in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity(tables.read_documents(spark, data_dir), labels)


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence, optionally including its ``ids``."""
    tokenizer_path = tables.resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, DOCUMENT_END_ID, with_ids=with_ids)
    )


def _build_predictions(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= PREDICTION_THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with duplicate text and mark the one to keep in each group."""
    return find_exact_duplicates(tables.read_documents(spark, data_dir))


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a class bigram model and a unigram baseline."""
    docs = tables.read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = fit_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *(col("unigram_score").alias("base_score"), "score", "perplexity"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents against quality rules calibrated per language to bound false rejections."""
    docs = tables.read_documents(spark, data_dir)
    labels = tables.labels(spark, data_dir, "quality")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_quality_rules(docs, labels, strata=["lang"])
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = ByteBpeTokenizer.from_file(
        tables.resolve_tokenizer_path(BPE_RANKS_FILE)
    )
    round_tripped = tables.read_documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip().alias("coded")
    )
    return round_tripped.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(coded.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = tables.read_documents(spark, data_dir)
    return _build_predictions(
        docs, train_toxicity_classifier(spark, data_dir).score(), TOXICITY_HOLDOUT
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 5-word shingles have Jaccard similarity >= 0.75."""
    return find_near_duplicates(tables.read_documents(spark, data_dir))


NEAR_COPY_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id,
    concat_ws(' ', {", ".join(f"lead(word, {n}) OVER along" for n in range(5))}) AS shingle
  FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 4, 1)
), sets AS (
  SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), cells AS (
  SELECT * FROM shingles JOIN sets USING (doc_id)
), links AS (
  SELECT a.doc_id, b.doc_id AS other FROM cells a JOIN cells b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM sets
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``; pages that match no rule are allowed."""
    return apply_url_rules(
        tables.read_pages(spark, data_dir),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )


URL_VERDICTS_SQL = f"""
WITH tails AS (
  SELECT page_id, if(url LIKE '%://%', url[strpos(url, '://') + 3:], '') AS tail FROM pages
), parts AS (
  SELECT page_id, split_part(split_part(tail, '#', 1), '?', 1) AS place,
    translate(split_part(place, '/', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
    place[length(host) + 1:] AS path
  FROM tails
), rules (domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = tables.read_documents(spark, data_dir)
    return _build_predictions(
        docs, train_quality_classifier(spark, data_dir).score(), QUALITY_HOLDOUT
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(tables.read_documents(spark, data_dir))
