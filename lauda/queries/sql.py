"""SQL fragments for the DuckDB reference queries that accompany the Spark jobs.

They share no regexes or helpers with the Spark code, so the two can be checked against each other.
"""

from collections.abc import Collection, Mapping

SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
WORD = r"\p{L}\p{N}_"

# DuckDB regexes do not support lookaround, so two Unicode noncharacters are inserted at each word
# boundary instead: a match ends on the first and starts on the second.
_END, _START = chr(0xFDD0), chr(0xFDD1)
_BOUNDARY_MARKERS = _END + _START
_OPTIONAL_MARKERS = f"[{_BOUNDARY_MARKERS}]*"
_OPTIONAL_DOT = rf"{_OPTIONAL_MARKERS}\.?{_OPTIONAL_MARKERS}"

URL = rf"(?i)(https?://|www\.)[^{SPACE}]+"
EMAIL = (
    rf"{_START}({_OPTIONAL_MARKERS}[{WORD}.+-])+{_OPTIONAL_MARKERS}@"
    rf"({_OPTIONAL_MARKERS}[{WORD}-])+{_OPTIONAL_MARKERS}\.({_OPTIONAL_MARKERS}[{WORD}.])+{_END}"
)
PAGE_MARKER = rf"(?i){_START}(f{_OPTIONAL_DOT}l{_OPTIONAL_DOT}s?|p{_OPTIONAL_DOT}g){_OPTIONAL_DOT}[{SPACE}]*{_OPTIONAL_MARKERS}\p{{Nd}}*{_END}"


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '\A[{SPACE}]+|[{SPACE}]+\z', '', 'g')"


def replace_with_space(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, '{pattern}', ' ', 'g')"


def extract_all(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, '{pattern}')"


def tokens(text: str) -> str:
    return extract_all(text, f"[^{SPACE}]+")


def joined(items: str) -> str:
    return f"coalesce(array_to_string({items}, ' '), '')"


def mark_boundaries(text: str, char_class: str = WORD) -> str:
    return rf"regexp_replace({text}, '[{char_class}]+', '{_BOUNDARY_MARKERS}\0{_BOUNDARY_MARKERS}', 'g')"


def bounded_pattern(*parts: str) -> str:
    """Build a regex anchored at boundary markers, allowing optional markers between its parts."""
    return f"{_START}{_OPTIONAL_MARKERS.join(parts)}{_END}"


def replace_bounded_with_space(text: str, pattern: str, char_class: str = WORD) -> str:
    return f"regexp_replace({replace_with_space(mark_boundaries(text, char_class), pattern)}, '[{_BOUNDARY_MARKERS}]', '', 'g')"


def rounded(value: str, decimals: int) -> str:
    return f"round_even(round(({value}) * 1e{decimals}, 7), 0) / 1e{decimals}"


def whole(value: str) -> str:
    return f"({rounded(value, 0)})::BIGINT"


def repaired(table: str) -> str:
    """Build a subquery that adds columns for the unwrapped and the encoding-repaired text."""
    return rf"""(
    WITH trimmed AS (SELECT *, {trim("coalesce(body, '')")} AS outer_text FROM {table}),
    opened AS (
        SELECT *, outer_text LIKE '{{%}}' AS wrapped, {trim("outer_text[2:-2]")} AS inner_text
        FROM trimmed),
    bare AS (
        SELECT *, CASE
            WHEN NOT wrapped THEN outer_text
            WHEN inner_text[1] = '"' AND inner_text[-1] = '"'
                THEN replace(inner_text[2:-2], '""', '"')
            ELSE replace(inner_text, '""', '"') END AS unwrapped
        FROM opened),
    bytes AS (
        SELECT *, CASE WHEN regexp_full_match(unwrapped, '[\x00-\x{{ff}}]+') THEN unhex(
            array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(unwrapped, '')], '')
        ) END AS latin1
        FROM bare)
    SELECT *, coalesce(try(decode(latin1)), unwrapped) AS repaired FROM bytes
)"""


def with_cleaning_steps(table: str) -> str:
    """Build a subquery that adds a column for the output of each cleaning step."""
    return clean_repaired_text(repaired(table))


def clean_repaired_text(table: str) -> str:
    return clean_basic_text(f"""(
    WITH spelled AS (SELECT *, lower(nfc_normalize(repaired)) AS lowered FROM {table}),
    addressless AS (
        SELECT *, {replace_bounded_with_space(replace_with_space("lowered", URL), EMAIL)} AS no_addresses FROM spelled)
    SELECT *, {joined(tokens(replace_bounded_with_space("no_addresses", PAGE_MARKER)))} AS body_basica
    FROM addressless
)""")


def clean_basic_text(table: str) -> str:
    return rf"""(
    WITH quiet AS (
        SELECT *, regexp_replace(body_basica, '[^a-zà-ü\p{{Nd}}_]', ' ', 'g') AS no_noise,
            (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
        FROM {table}),
    kept AS (
        SELECT *, [t FOR t IN {tokens("no_noise")} IF length(t) > 1
            AND NOT regexp_full_match(t, '\p{{Nd}}+') AND NOT list_contains(stop_list, t)] AS terms
        FROM quiet)
    SELECT *, {joined("terms")} AS body_completa FROM kept
)"""


_CASE_NUMBER = "|".join(
    bounded_pattern(*template.split())
    for template in (r"\d{7} - \d\d \. \d{4} \. \d \. \d\d \. \d{4}", r"\d{20}")
)
_MONTH = "janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro"
_DATE = "|".join(
    [
        bounded_pattern(r"\d\d?", "/", r"\d\d?", "/", r"\d\d(\d\d)?"),
        bounded_pattern(r"\d\d?", r"\.", r"\d\d?", r"\.", r"\d\d(\d\d)?"),
        bounded_pattern(r"\d\d?", f"(?i: de ({_MONTH}) de )", r"\d{4}"),
    ]
)


def strip_numbers(table: str) -> str:
    return rf"""
WITH mended AS (
    -- Twice, as a match uses up the letter that the next one would start with.
    SELECT id, regexp_replace(regexp_replace(repaired,
        '(\pL)-\r?\n(\pL)', '\1\2', 'g'), '(\pL)-\r?\n(\pL)', '\1\2', 'g') AS lines
    FROM {table}),
spaced AS (SELECT id, {joined(tokens("lines"))} AS line FROM mended),
numberless AS (
    SELECT id, {replace_bounded_with_space("line", _CASE_NUMBER, "0-9")} AS rest,
        len({extract_all(mark_boundaries("line", "0-9"), _CASE_NUMBER)}) AS case_numbers
    FROM spaced)
SELECT id, {joined(tokens(replace_bounded_with_space("rest", _DATE, "0-9")))} AS text,
    case_numbers, len({extract_all(mark_boundaries("rest", "0-9"), _DATE)}) AS dates
FROM numberless
"""


def strip_boilerplate_lines(table: str, fit_table: str) -> str:
    trimmed_lines = f"[{trim('line')} FOR line IN string_split(repaired, chr(10))]"
    select_lines = f"SELECT id, repaired, list_filter({trimmed_lines}, lambda line: line <> '') AS lines"
    return f"""
WITH split AS ({select_lines} FROM {table}), deciding AS ({select_lines} FROM {fit_table}),
shared AS (
    SELECT line FROM (SELECT repaired, unnest(lines) AS line FROM deciding WHERE len(lines) > 1)
    GROUP BY line HAVING count(DISTINCT repaired) >= 5),
listed AS (SELECT *, (SELECT coalesce(list(line), []) FROM shared) AS banned FROM split),
stripped AS (
    SELECT *, [line FOR line IN lines IF len(lines) = 1 OR NOT list_contains(banned, line)] AS kept
    FROM listed)
SELECT id, coalesce(list_aggregate(kept, 'string_agg', chr(10)), '') AS text,
    len(lines) - len(kept) AS lines_removed
FROM stripped
"""


def with_refinements(table: str, fit_table: str, options: Collection[str]) -> str:
    """Add ``body_completa`` cleaned with ``options``, detecting boilerplate from ``fit_table``."""
    texts, tokens_expr = repaired(table), "terms"
    if "boilerplate" in options:
        texts = f"(SELECT id, text AS repaired FROM ({strip_boilerplate_lines(texts, repaired(fit_table))}))"
    if "numbers_dates" in options:
        texts = f"(SELECT id, text AS repaired FROM ({strip_numbers(texts)}))"
    if "negations" in options:
        tokens_expr = f"[t FOR t IN {tokens('no_noise')} IF t IN ('não', 'nem', 'sem') OR t IN terms]"
    term_expr = "coalesce(lemma, form)" if "lemmas" in options else "form"
    return f"""(
    SELECT * EXCLUDE (joined), coalesce(joined, '') AS body_completa FROM {table} LEFT JOIN (
        SELECT id, string_agg({term_expr}, ' ' ORDER BY place) AS joined
        FROM (
            SELECT id, unnest(words) AS form, generate_subscripts(words, 1) AS place
            FROM (SELECT id, {tokens_expr} AS words FROM {clean_repaired_text(texts)}))
        LEFT JOIN {PREFERRED_WORD_FORMS} USING (form) GROUP BY id) USING (id)
)"""


def top(term_counts: str, top_n: int, partition_by: str = "") -> str:
    """Select the ``top_n`` most frequent rows of a (``term``, ``freq``) table, with ``term_rank``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
    SELECT *, row_number() OVER ({partition_clause} ORDER BY freq DESC, term)::INT AS term_rank
    FROM {term_counts} QUALIFY term_rank <= {top_n}
)"""


PREFERRED_WORD_FORMS = """(
    SELECT DISTINCT ON (form) form, lemma, pos_tag FROM word_forms
    ORDER BY form, usage_count DESC NULLS LAST, lemma, pos_tag
)"""
VALID_PAGES = "(SELECT * FROM train_pages WHERE category BETWEEN -1 AND 4)"
BOTH_SPLITS = """(
    SELECT 'train' AS split_name, id, body FROM train_pages
    UNION ALL SELECT 'test', id, body FROM test_pages
)"""
VALID_SPLITS = f"""(
    SELECT 'train' AS split_name, id, body FROM {VALID_PAGES}
    UNION ALL SELECT 'test', id, body FROM test_pages
)"""
TRAINING_SET = f"""(
    SELECT * FROM train_pages WHERE category BETWEEN 0 AND 4 AND len({tokens("body")}) >= 10
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY id) = 1
)"""
TRAINING_FOLDS = f"""(
    SELECT *, ((row_number() OVER (PARTITION BY category ORDER BY id) - 1) % 5)::INT AS fold
    FROM {TRAINING_SET}
)"""
CLEANED_PAGES = with_cleaning_steps("train_pages")
CLEANED_VALID_PAGES = with_cleaning_steps(VALID_PAGES)
ALL_FOLD_TRIALS = "(0, 5, 90), (1, 5, 90), (2, 5, 90), (3, 5, 90), (4, 5, 90)"


def naive_bayes(
    trials: str,
    column: str = "body_completa",
    pages: str = with_cleaning_steps(TRAINING_FOLDS),
) -> str:
    """Build CTEs that fit and score each trial, given as (held-out fold, min_df, max_df_pct)."""
    return f"""
WITH folded AS MATERIALIZED (
    SELECT id, category, fold, {tokens(column)} AS words FROM {pages}),
trials AS (
    SELECT *, concat_ws(' ', held, min_df, max_df_pct) AS trial
    FROM (VALUES {trials}) AS listed(held, min_df, max_df_pct)),
counts AS (
    SELECT id, category, fold, term, count(*) AS n
    FROM (SELECT id, category, fold, unnest(words) AS term FROM folded) GROUP BY ALL),
sizes AS (
    SELECT trials.*, count(*) AS fit_pages FROM trials JOIN folded ON fold <> held GROUP BY ALL),
priors AS (
    SELECT trial, held, category AS class, ln(count(*) / fit_pages) AS prior
    FROM sizes JOIN folded ON fold <> held GROUP BY trial, held, category, fit_pages),
vocabulary AS (
    SELECT trial, term, ln((fit_pages + 1) / (count(*) + 1)) AS idf
    FROM sizes JOIN counts ON fold <> held GROUP BY trial, term, fit_pages, min_df, max_df_pct
    HAVING count(*) >= min_df AND count(*) * 100 <= max_df_pct * fit_pages),
seen AS (
    SELECT trial, term, category AS class, sum(n) AS freq
    FROM trials JOIN counts ON fold <> held GROUP BY ALL),
smoothed AS (
    SELECT *, coalesce(freq, 0) * idf + 1 AS mass
    FROM vocabulary JOIN priors USING (trial) LEFT JOIN seen USING (trial, term, class)),
weights AS (
    SELECT *, idf * ln(mass / sum(mass) OVER (PARTITION BY trial, class)) AS weight FROM smoothed),
likelihoods AS (
    SELECT trial, id, class, sum(n * weight ORDER BY term) AS likelihood
    FROM weights JOIN counts USING (term) WHERE fold = held GROUP BY ALL),
predictions AS (
    SELECT trial, id, category, class AS predicted, prior + coalesce(likelihood, 0) AS log_score
    FROM priors JOIN folded ON fold = held LEFT JOIN likelihoods USING (trial, id, class)
    QUALIFY row_number() OVER (PARTITION BY trial, id ORDER BY log_score DESC, class) = 1),
tallies AS (
    SELECT trial, class, count(*) FILTER (category = class) AS support,
        count(*) FILTER (predicted = class) AS guesses,
        count(*) FILTER (category = class AND predicted = class) AS hits
    FROM (SELECT trial, unnest(range(5)) AS class FROM trials) LEFT JOIN predictions USING (trial)
    GROUP BY ALL),
class_scores AS (
    SELECT *, hits / greatest(guesses, 1) AS p, hits / greatest(support, 1) AS r,
        2 * hits / greatest(support + guesses, 1) AS f
    FROM tallies),
trial_scores AS (
    SELECT trial, sum(support)::BIGINT AS pages, sum(hits)::BIGINT AS correct,
        avg(f ORDER BY class) AS macro_f1,
        sum(f * support) / greatest(sum(support), 1) AS weighted_f1,
        (SELECT count(*) FROM vocabulary WHERE vocabulary.trial = class_scores.trial) AS vocabulary
    FROM class_scores GROUP BY trial)
"""


def compare_text_variants(variants: Mapping[str, str], variant_column: str) -> str:
    """Build a query comparing each variant's held-out scores with the default cleaning baseline."""
    score_queries = (f"""({naive_bayes("(0, 5, 90)", pages=pages)}
SELECT '{name}' AS {variant_column},
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE fold > 0) AS fit_tokens,
    vocabulary, pages, correct,
    (SELECT count(*) FROM predictions ANTI JOIN plainly_right USING (id) WHERE category = predicted)
        AS gained,
    (SELECT count(*) FROM predictions JOIN plainly_right USING (id) WHERE category <> predicted)
        AS lost,
    macro_f1
FROM trial_scores)""" for name, pages in variants.items())
    return f"""
WITH plainly_right AS (
    {naive_bayes("(0, 5, 90)")} SELECT id FROM predictions WHERE category = predicted)
{" UNION ALL ".join(score_queries)}
"""
