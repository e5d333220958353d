"""Text repair jobs fitted on the corpus: boilerplate passages, OCR errors and word boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.operators.passages import MIN_TEXTS, SHINGLE_SIZE
from lauda.operators.spelling import SpellingConfig
from lauda.operators.word_boundaries import WordBoundaryConfig
from lauda.plans import repairs
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def strip_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = SHINGLE_SIZE,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Remove shingles shared by many training texts from the basic-cleaned text of both splits."""
    train, test = Corpus(spark, data_dir).splits().values()
    return repairs.strip_repeated_passages(train, test, shingle_size, min_texts)


def _repair_input_sql(pages: str, fit_condition: str) -> str:
    """Build the input query for a repair: each page's text and whether it is used for fitting."""
    return f"SELECT split_name, id, {fit_condition} AS teaches, body_basica AS text FROM {pages}"


def _flag_repeated_tokens_sql(input_sql: str) -> str:
    return f"""
WITH pages AS MATERIALIZED (
    SELECT split_name, id, teaches, {sql.tokens("text")} AS words,
        dense_rank() OVER (ORDER BY text) AS text_no
    FROM ({input_sql})),
places AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest([words[i : i + 9] FOR i IN range(1, len(words) + 1)]) AS run
    FROM pages),
shared AS (
    SELECT run, true AS opens FROM places WHERE teaches AND len(run) = 10
    GROUP BY run HAVING count(DISTINCT text_no) >= 5),
marked AS (
    SELECT *, count(opens) OVER (page ROWS 9 PRECEDING) > 0 AS lost,
        count(opens) OVER (page ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) > 0 AS follows_lost
    FROM places LEFT JOIN shared USING (run)
    WINDOW page AS (PARTITION BY split_name, id ORDER BY place))"""


def _strip_passages_sql(input_sql: str) -> str:
    return f"""{_flag_repeated_tokens_sql(input_sql)}
SELECT split_name, id,
    coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '') AS text,
    count(*) FILTER (lost) AS tokens_removed,
    count(*) FILTER (lost AND NOT follows_lost) AS passages_removed
FROM (SELECT split_name, id FROM pages) LEFT JOIN marked USING (split_name, id) GROUP BY ALL
"""


_INPUT_FIT_ON_TRAIN_SPLIT = _repair_input_sql(
    sql.with_cleaning_steps(sql.BOTH_SPLITS), "split_name = 'train'"
)

STRIP_REPEATED_PASSAGES_SQL = _strip_passages_sql(_INPUT_FIT_ON_TRAIN_SPLIT)


def passage_catalogue(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = SHINGLE_SIZE,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """List each removed boilerplate passage with its page positions and most frequent class."""
    train, test = Corpus(spark, data_dir).splits().values()
    return repairs.catalogue_passages(train, test, shingle_size, min_texts)


PASSAGE_CATALOGUE_SQL = f"""{_flag_repeated_tokens_sql(_INPUT_FIT_ON_TRAIN_SPLIT)},
numbered AS (
    SELECT *, max(place) OVER page AS last_place,
        count(*) FILTER (NOT lost) OVER (page ORDER BY place) AS stretch
    FROM marked WINDOW page AS (PARTITION BY split_name, id)),
stretches AS MATERIALIZED (
    SELECT * FROM (
        SELECT split_name, id, string_agg(word, ' ' ORDER BY place) AS passage, count(*) AS tokens,
            bool_or(place = 1) AS is_first, bool_or(place = last_place) AS is_last
        FROM numbered WHERE lost GROUP BY split_name, id, stretch)
    JOIN {sql.BOTH_SPLITS} USING (split_name, id)),
leaders AS (
    SELECT DISTINCT ON (passage) passage, category AS top_category,
        votes / sum(votes) OVER (PARTITION BY passage) AS top_share
    FROM (
        SELECT passage, category, count(DISTINCT body) AS votes
        FROM stretches JOIN train_pages USING (id, body)
        WHERE split_name = 'train' AND category BETWEEN 0 AND 4 GROUP BY ALL)
    ORDER BY passage, votes DESC, category)
SELECT passage, tokens, count(DISTINCT body) AS bodies,
    count(DISTINCT id) FILTER (split_name = 'train') AS train_pages,
    count(DISTINCT id) FILTER (split_name = 'test') AS test_pages,
    count(DISTINCT (split_name, id)) FILTER (is_first) AS opening_pages,
    count(DISTINCT (split_name, id)) FILTER (is_last) AS closing_pages,
    count(*) * tokens AS tokens_removed, top_category, top_share
FROM stretches LEFT JOIN leaders USING (passage) GROUP BY passage, tokens, top_category, top_share
"""


def ocr_spelling_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_length: int = SpellingConfig.min_length,
    min_freq: int = SpellingConfig.min_freq,
    min_ratio: int = SpellingConfig.min_ratio,
) -> DataFrame:
    """Replace rare words with similar frequent ones in the basic-cleaned text of both splits."""
    corpus = Corpus(spark, data_dir)
    config = SpellingConfig(min_length, min_freq, min_ratio)
    return repairs.repair_spelling(
        *corpus.splits().values(),
        corpus.table("word_forms"),
        TableStore(spark, output_dir),
        config,
    )


def _repair_spelling_sql(input_sql: str) -> str:
    return rf"""
WITH as_read AS MATERIALIZED ({input_sql}),
parts AS MATERIALIZED (
    SELECT split_name, id, teaches, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT *, {sql.extract_all("text", f"[{sql.WORD}]+|[^{sql.WORD}]+")} AS runs FROM as_read)),
words AS (SELECT word, count(*) FILTER (teaches) AS freq FROM parts GROUP BY word),
pairs AS MATERIALIZED (
    SELECT s.word, s.freq, c.word AS fix, c.freq AS fix_freq
    FROM (
        SELECT * FROM words WHERE length(word) >= 4 AND regexp_matches(word, '\pL')
            AND NOT contains(word, '_') AND word NOT IN (SELECT form FROM word_forms)) s
    JOIN (SELECT * FROM words WHERE freq >= 5 AND regexp_full_match(word, '\pL+')) c
        ON c.freq >= 10 * s.freq AND length(s.word) - length(c.word) BETWEEN -1 AND 2
        AND (s.word[1] = c.word[1] OR s.word[-2 :] = c.word[-2 :])),
rests AS (
    SELECT *, word[same + 1 :] AS a, fix[same + 1 :] AS b FROM (
        SELECT *, len([i FOR i IN range(1, length(fix) + 1) IF word[: i] = fix[: i]]) AS same
        FROM pairs WHERE levenshtein(word, fix) <= 8)),
slips AS (
    SELECT *, a[: length(a) - ending] AS misread, b[: length(b) - ending] AS meant FROM (
        SELECT *, len([i FOR i IN range(1, length(b) + 1) IF a[-i :] = b[-i :]]) AS ending
        FROM rests)
    WHERE length(misread) <= 2 AND length(meant) <= 1),
weighted AS (
    SELECT *, 1 + count(*) FILTER (freq > 0 AND options = 1) OVER (PARTITION BY misread, meant)
        AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS options FROM slips)),
fixes AS (
    SELECT DISTINCT ON (word) word, fix FROM weighted ORDER BY word, fix_freq * weight DESC, fix)
SELECT split_name, id, teaches,
    coalesce(string_agg(coalesce(fix, word), '' ORDER BY place), '') AS text, count(fix) AS changed
FROM as_read LEFT JOIN parts USING (split_name, id, teaches) LEFT JOIN fixes USING (word)
GROUP BY ALL
"""


_IN_TRAINING_SET = f"split_name = 'train' AND id IN (SELECT id FROM {sql.TRAINING_SET})"
_INPUT_FIT_ON_TRAINING_SET = _repair_input_sql(
    sql.with_cleaning_steps(sql.BOTH_SPLITS), _IN_TRAINING_SET
)

OCR_SPELLING_REPAIR_SQL = f"""
SELECT * EXCLUDE (teaches) FROM ({_repair_spelling_sql(_INPUT_FIT_ON_TRAINING_SET)})
"""


def repair_word_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_half: int = WordBoundaryConfig.min_half,
    min_freq: int = WordBoundaryConfig.min_freq,
    min_ratio: int = WordBoundaryConfig.min_ratio,
) -> DataFrame:
    """Merge broken words and split concatenated words in the basic-cleaned text of both splits."""
    corpus = Corpus(spark, data_dir)
    config = WordBoundaryConfig(min_half, min_freq, min_ratio)
    return repairs.repair_word_boundaries(
        *corpus.splits().values(),
        corpus.table("word_forms"),
        TableStore(spark, output_dir),
        config,
    )


REPAIR_WORD_BOUNDARIES_SQL = rf"""
WITH as_read AS MATERIALIZED ({_INPUT_FIT_ON_TRAINING_SET}),
parts AS MATERIALIZED (
    SELECT *, lead(part) OVER page AS gap, lead(part, 2) OVER page AS following
    FROM (
        SELECT split_name, id, teaches, unnest(runs) AS part, generate_subscripts(runs, 1) AS place
        FROM (SELECT *, {sql.extract_all("text", f"[{sql.WORD}]+|[^{sql.WORD}]+")} runs FROM as_read))
    WINDOW page AS (PARTITION BY split_name, id ORDER BY place)),
words AS (
    SELECT part AS word, count(*) FILTER (teaches) AS word_freq FROM parts
    WHERE regexp_full_match(part, '\pL+') GROUP BY ALL),
rivals AS MATERIALIZED (
    SELECT *, least(length(part), length(following)) >= 2 AS long_halves FROM (
        SELECT part, gap, following, count(*) FILTER (teaches) AS pair_freq FROM parts
        WHERE gap IN (' ', '- ') GROUP BY ALL)
    JOIN words ON word = part || following),
joinings AS (
    SELECT part, gap, following, word AS whole FROM rivals
    WHERE word_freq >= 5 AND (gap = '- ' OR long_halves AND EXISTS (
        FROM words half WHERE half.word IN (part, following)
            AND rivals.word_freq >= 10 * half.word_freq
            AND half.word NOT IN (SELECT form FROM word_forms)))),
partings AS (
    SELECT DISTINCT ON (word) word AS part, rivals.part || ' ' || following AS halves FROM rivals
    WHERE gap = ' ' AND long_halves AND pair_freq >= greatest(5, 10 * word_freq)
        AND word NOT IN (SELECT form FROM word_forms)
    ORDER BY word, pair_freq DESC, length(rivals.part)),
marked AS (
    SELECT *, count(whole) OVER (
        PARTITION BY split_name, id ORDER BY place ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 0
        AS is_free
    FROM parts LEFT JOIN joinings USING (part, gap, following) LEFT JOIN partings USING (part)),
kept AS (
    SELECT *, if(is_free, coalesce(whole, halves, part), part) AS mended FROM marked
    QUALIFY count(whole) FILTER (is_free) OVER (
        PARTITION BY split_name, id ORDER BY place ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 0)
SELECT split_name, id, coalesce(string_agg(mended, '' ORDER BY place), '') AS text,
    count(whole) FILTER (is_free) AS joined,
    count(halves) FILTER (is_free AND whole IS NULL) AS parted
FROM as_read LEFT JOIN kept USING (split_name, id) GROUP BY ALL
"""


def repair_delivered_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Correct spelling and remove boilerplate passages in each delivery using a saved model.

    The model is fitted on the training set and saved as ``repairer``. If ``model_dir`` (the output
    directory of an earlier run) is given, its model is loaded and the labelled corpus is not read.
    """
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    if model_dir is None:
        model = repairs.TextRepairModel.fit(
            corpus.table("train_pages"), corpus.table("word_forms")
        )
        model.save(store, "repairer")
    else:
        model = repairs.TextRepairModel.load(TableStore(spark, model_dir), "repairer")
    repaired = model.repair(
        corpus.table("page_feed").select("delivery_id", "id", "body")
    )
    return store.write("repaired_deliveries", repaired.distinct())


_TRAINING_AND_FEED_PAGES = f"""(
    SELECT 'train' AS split_name, id, body FROM {sql.TRAINING_SET}
    UNION SELECT 'feed', delivery_id, body FROM page_feed
)"""

REPAIR_DELIVERED_PAGES_SQL = f"""
WITH respelled AS MATERIALIZED (
    {_repair_spelling_sql(_repair_input_sql(sql.with_cleaning_steps(_TRAINING_AND_FEED_PAGES), "split_name = 'train'"))})
SELECT id AS delivery_id, page AS id, stripped.text, changed, tokens_removed, passages_removed
FROM ({_strip_passages_sql("FROM respelled")}) stripped JOIN respelled USING (split_name, id)
JOIN (SELECT DISTINCT delivery_id AS id, id AS page FROM page_feed) USING (id)
WHERE split_name = 'feed'
"""


def repair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of spelling correction and boilerplate removal on held-out F1."""
    corpus = Corpus(spark, data_dir)
    dictionaries = corpus.table("word_forms"), corpus.stop_words()
    return repairs.compare_repairs(corpus.table("train_pages"), *dictionaries)


def _clean_with_folds_sql(input_sql: str) -> str:
    return sql.clean_basic_text(
        f"""(
    SELECT id, category, fold, text AS body_basica FROM ({input_sql}) JOIN {sql.TRAINING_FOLDS} USING (id))"""
    )


_TRAIN_SPLIT_WITH_FOLDS = f"(SELECT 'train' AS split_name, * FROM {sql.TRAINING_FOLDS})"
_UNREPAIRED_INPUT = _repair_input_sql(
    sql.with_cleaning_steps(_TRAIN_SPLIT_WITH_FOLDS), "fold > 0"
)

REPAIR_COMPARISON_SQL = sql.compare_text_variants(
    {
        "none": _clean_with_folds_sql(_UNREPAIRED_INPUT),
        "spelling": _clean_with_folds_sql(_repair_spelling_sql(_UNREPAIRED_INPUT)),
        "passages": _clean_with_folds_sql(_strip_passages_sql(_UNREPAIRED_INPUT)),
        "both": _clean_with_folds_sql(
            _strip_passages_sql(_repair_spelling_sql(_UNREPAIRED_INPUT))
        ),
    },
    "repair",
)
