"""Length and OCR noise metrics for the raw text of the valid training pages.

Computing metrics is cheaper than shuffling the text to deduplicate it, so only metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lauda.functions.measures import LENGTH_METRICS, NOISE_METRICS
from lauda.models.byte_pairs import MERGES
from lauda.operators import lengths, noise, sketches
from lauda.operators.labels import valid_pages
from lauda.plans.model_inputs import (
    INPUT_LENGTHS,
    compare_truncations,
    tokenize_and_truncate,
)
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def _with_iqr_bounds_sql(metrics_sql: str, columns: str) -> str:
    return f"""(
    WITH long AS (UNPIVOT ({metrics_sql}) ON {columns} INTO NAME metric VALUE x),
    quartiles AS (
        SELECT metric, category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
            quantile_cont(x, 0.75) AS q3
        FROM long GROUP BY ALL)
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM long JOIN quartiles USING (metric, category)
)"""


_BOX_STATS_COLUMNS = """
    count(*) AS pages, q1, q2, q3, least(min(x) FILTER (x >= lower_fence), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outliers
"""


def length_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters, words and sentences in each page."""
    return _load_length_metrics(Corpus(spark, data_dir)).drop("body")


LENGTH_METRICS_SQL = f"""
SELECT id, category, length(body) AS num_chars, len({sql.tokens("body")}) AS num_words,
    len({sql.extract_all("body", "[.!?]+")}) AS num_sentences
FROM {sql.VALID_PAGES}
"""


def length_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of page length."""
    return lengths.length_describe(_load_length_metrics(Corpus(spark, data_dir)))


LENGTH_DESCRIBE_SQL = f"""
SELECT metric, count(x) AS pages, {sql.rounded("avg(x)", 1)} AS mean_value,
    {sql.rounded("stddev_samp(x)", 1)} AS std_value, min(x)::DOUBLE AS min_value,
    {sql.rounded("quantile_cont(x, 0.25)", 1)} AS q1, {sql.rounded("median(x)", 1)} AS q2,
    {sql.rounded("quantile_cont(x, 0.75)", 1)} AS q3, max(x)::DOUBLE AS max_value
FROM ({LENGTH_METRICS_SQL})
UNPIVOT INCLUDE NULLS (x FOR metric IN (num_chars, num_words, num_sentences))
GROUP BY metric
"""


def length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean page length per class."""
    corpus = Corpus(spark, data_dir)
    return lengths.length_by_class(
        _load_length_metrics(corpus), corpus.table("class_labels")
    )


LENGTH_BY_CLASS_SQL = f"""
SELECT category, class_name, {sql.rounded("avg(num_chars)", 1)} AS mean_chars,
    {sql.rounded("avg(num_words)", 1)} AS mean_words,
    {sql.rounded("avg(num_sentences)", 1)} AS mean_sentences
FROM class_labels LEFT JOIN ({LENGTH_METRICS_SQL}) USING (category) GROUP BY category, class_name
"""


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of page word counts per class."""
    return lengths.length_box_stats(_load_length_metrics(Corpus(spark, data_dir)))


LENGTH_BOX_STATS_SQL = f"""
SELECT category, {_BOX_STATS_COLUMNS} FROM {_with_iqr_bounds_sql(LENGTH_METRICS_SQL, "num_words")}
GROUP BY category, q1, q2, q3
"""


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of page word counts, with the mean and median."""
    return lengths.length_histogram(_load_length_metrics(Corpus(spark, data_dir)), bins)


LENGTH_HISTOGRAM_SQL = f"""
WITH words AS (SELECT num_words AS x FROM ({LENGTH_METRICS_SQL}) WHERE x IS NOT NULL),
bins AS (
    SELECT unnest(range(50))::INT AS bin_no, min(x) - (min(x) = max(x))::INT / 2 AS lo,
        max(x) + (min(x) = max(x))::INT / 2 AS hi, {sql.whole("avg(x)")} AS mean_words,
        {sql.whole("median(x)")} AS median_words
    FROM words HAVING count(*) > 0)
SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    (SELECT count(*) FROM words WHERE least(floor((x - lo) * 50 / (hi - lo)), 49) = bin_no)
        AS pages,
    mean_words, median_words
FROM bins
"""


def token_limit_by_class(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Estimate how many pages per class exceed a model input of ``limit`` tokens."""
    return lengths.token_limit_by_class(
        _load_length_metrics(Corpus(spark, data_dir)), limit
    )


TOKEN_LIMIT_BY_CLASS_SQL = f"""
SELECT category, count(*) AS pages, quantile_cont(num_words, 0.75) AS p75_words,
    max(num_words) AS max_words, count(*) FILTER (num_words >= 427) AS surely_over,
    count(*) FILTER (num_words >= 342) AS maybe_over
FROM ({LENGTH_METRICS_SQL}) WHERE num_words IS NOT NULL GROUP BY category
"""


def noise_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of special characters, digits and uppercase letters per page."""
    return _load_noise_metrics(Corpus(spark, data_dir)).drop("body")


NOISE_METRICS_SQL = rf"""
SELECT id, category,
    len(regexp_extract_all(text, '[^{sql.WORD}{sql.SPACE}.,;:!?()''"°%/-]')) / n AS prop_especiais,
    len(regexp_extract_all(text, '\p{{Nd}}')) / n AS prop_digitos,
    len(regexp_extract_all(text, '[A-ZÀÁÂÃÇÈÉÊÌÍÎÒÓÔÕÙÚÛ]')) / n AS prop_maiusculas
FROM (SELECT *, coalesce(body, '') AS text, greatest(length(body), 1) AS n FROM {sql.VALID_PAGES})
"""
_NOISE_IQR_BOUNDS = _with_iqr_bounds_sql(
    NOISE_METRICS_SQL, "prop_especiais, prop_digitos, prop_maiusculas"
)


def noise_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each OCR noise metric per class."""
    corpus = Corpus(spark, data_dir)
    return noise.noise_by_class(
        _load_noise_metrics(corpus), corpus.table("class_labels")
    )


NOISE_BY_CLASS_SQL = f"""
SELECT category, class_name, {sql.rounded("avg(prop_especiais)", 4)} AS prop_especiais,
    {sql.rounded("avg(prop_digitos)", 4)} AS prop_digitos,
    {sql.rounded("avg(prop_maiusculas)", 4)} AS prop_maiusculas
FROM class_labels LEFT JOIN ({NOISE_METRICS_SQL}) USING (category) GROUP BY category, class_name
"""


def noise_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of each noise metric per class."""
    return noise.noise_box_stats(_load_noise_metrics(Corpus(spark, data_dir)))


NOISE_BOX_STATS_SQL = f"""
SELECT metric, category, {_BOX_STATS_COLUMNS} FROM {_NOISE_IQR_BOUNDS} GROUP BY metric, category, q1, q2, q3
"""


def noise_outlier_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with noise above their class's upper IQR bound, e.g. failed scans and tables."""
    return noise.find_noise_outliers(noise_metrics(spark, data_dir))


NOISE_OUTLIER_PAGES_SQL = f"""
SELECT id, metric, category, x AS metric_value, upper_fence FROM {_NOISE_IQR_BOUNDS}
WHERE x > upper_fence
"""


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 99th percentile of each metric per class in a single pass."""
    metrics_df = noise.with_noise_metrics(_load_length_metrics(Corpus(spark, data_dir)))
    return sketches.approx_metric_quantiles(
        metrics_df, (*LENGTH_METRICS, *NOISE_METRICS)
    )


def subword_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merges: int = MERGES,
    head: int = 128,
    tail: int = 384,
) -> DataFrame:
    """Train BPE on the corpus, count tokens per page and truncate to the model input length."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return tokenize_and_truncate(
        corpus.train_pages(), corpus.test_pages(), store, merges, head, tail
    )


def truncation_comparison(
    spark: SparkSession,
    data_dir: str,
    merges: int = MERGES,
    inputs: Sequence[int] = INPUT_LENGTHS,
) -> DataFrame:
    """Compare held-out F1 when long pages are truncated to their head, tail or both ends."""
    corpus = Corpus(spark, data_dir)
    return compare_truncations(
        corpus.table("train_pages"), corpus.stop_words(), merges, inputs
    )


def _load_length_metrics(corpus: Corpus) -> DataFrame:
    return lengths.with_length_metrics(valid_pages(corpus.train_pages()))


def _load_noise_metrics(corpus: Corpus) -> DataFrame:
    return noise.with_noise_metrics(valid_pages(corpus.train_pages()))
