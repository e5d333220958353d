"""Tests for the text cleaning rules. All addresses and mojibake samples are synthetic."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lauda.functions import measures, text, tokens
from lauda.operators import boilerplate, cleaning
from tests.odd_corpus import BOLD_A, EDGE_CASE_BODIES
from tests.support import GENERAL_STOP_WORDS, STOP_WORDS, garble

# (raw text, expected after basic cleaning, expected after full cleaning)
CLEANING_CASES = [
    (None, "", ""),
    (" \t\xa0\n", "", ""),
    ('{"conclusÃ£o da uniÃ£o"}', "conclusão da união", "conclusão união"),
    ('{"Conclusão da União"}', "conclusão da união", "conclusão união"),
    ('{"voto ""vencido"" hoje"}', 'voto "vencido" hoje', "voto vencido hoje"),
    ('{"tipo": "voto"}', 'tipo": "voto', "tipo voto"),
    ('{"}', "", ""),
    ("{{voto}}", "{voto}", "voto"),
    ("uniÃ£o réu", "uniã£o réu", "uniã réu"),
    ("uniÃ£o €", "uniã£o €", "uniã"),
    ("uniÃ£o Ã\xa0", "uniã£o ã", "uniã"),
    ("Re\N{COMBINING ACUTE ACCENT}u", "réu", "réu"),
    ("ver HTTPS://exemplo.test/a, www.exemplo.test joão@exemplo.test.", "ver .", "ver"),
    ("autos fls. 123 pg7 f.l.s. 9 fim", "autos fim", "autos fim"),
    ("fls. 12/15 fls. 12v fl.", "/15 12v .", "12v"),
    (
        "flagrante flácido pgr pág. 3",
        "flagrante flácido pgr pág. 3",
        "flagrante flácido pgr pág",
    ),
    (
        "ARTIGO_102 LEI_8080 1234 STF",
        "artigo_102 lei_8080 1234 stf",
        "artigo_102 lei_8080",
    ),
    ("§ 5º intime-se 4÷2 straße", "§ 5º intime-se 4÷2 straße", "intime 4÷2 stra"),
    ("não provido provido", "não provido provido", "provido provido"),
    ("voto\x1cfinal\N{EM SPACE}lido", "voto final lido", "voto final lido"),
]

FRAGMENTS = [
    *"fF.lLsSpPgG1٣ \n\xa0\x1c\x85@+-_/aãÃ³²ſ",
    *("fls", "f.l", "pg", "www.", "http://", "a@b.c", "de", "lei_1"),
    *(BOLD_A, "\N{COMBINING ACUTE ACCENT}", "\N{ZERO WIDTH SPACE}"),
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=60,
    max_size=60,
)
arbitrary_texts = st.lists(
    st.text(st.characters(codec="utf-8"), max_size=8), min_size=40, max_size=40
)
fast_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function to a list of texts and collects the results."""

    def run(column_fn, texts):
        result_df = table(zip(texts), "t string").select(column_fn(F.col("t")))
        return [row[0] for row in result_df.collect()]

    return run


def test_basic_and_full_cleaning(table):
    pages_df = table([(raw,) for raw, _, _ in CLEANING_CASES], "body string")
    assert (
        list(map(tuple, cleaning.clean_both_levels(pages_df, STOP_WORDS).collect()))
        == CLEANING_CASES
    )


def test_profiling_words_are_extracted_from_raw_text(apply):
    cases = {
        "O STF não julga": ["stf", "julga"],
        "artigo_102 lei8 lingüiça voto": ["voto"],
        "extraordinÃ¡rio": ["extraordinã", "rio"],
        "acÃ³rdÃ£o": [],
        f"{BOLD_A}voto": [],
    }

    def extract_words(col):
        return tokens.remove_stop_words(
            tokens.extract_profiling_words(col), GENERAL_STOP_WORDS
        )

    assert apply(extract_words, cases) == list(cases.values())


def test_stop_words_support_special_characters(apply):
    stop_words = {"d'água", "\\", "${x}", ""}
    body = " ".join([*stop_words, "voto"])
    filtered_tokens = apply(
        lambda col: tokens.remove_stop_words(F.split(col, " "), stop_words), [body]
    )
    assert filtered_tokens == [["voto"]]


def test_length_and_noise_metrics(apply):
    cases = {
        '{"Lei 12"}': (10, 2, 0, 0.2, 0.2, 0.1),
        "Oi... Já?!": (10, 2, 2, 0.0, 0.0, 0.2),
        "nÃ£o": (4, 1, 0, 0.25, 0.0, 0.25),
        "": (0, 0, 0, 0.0, 0.0, 0.0),
        None: (None, None, None, 0.0, 0.0, 0.0),
    }

    def compute_metrics(col):
        return F.struct(
            *(measures.length_metrics(col) | measures.noise_metrics(col)).values()
        )

    assert list(map(tuple, apply(compute_metrics, cases))) == list(cases.values())


# Reference regexes for URLs, email addresses and page markers, in Python `re` syntax.
@pytest.mark.parametrize(
    ("step", "pattern"),
    [
        (text.blank_urls, r"(?i)(?:https?://|www\.)\S+"),
        (text.blank_emails, r"\b[\w.+-]+@[\w-]+\.[\w.]+\b"),
        (text.blank_page_marks, r"(?i)\b(f\.?l\.?s?\.?|p\.?g\.?)\s*\d*\b"),
    ],
)
@fast_settings
@given(texts=edge_case_texts)
def test_blanking_matches_unicode_aware_python_regex(apply, step, pattern, texts):
    assert apply(step, texts) == [re.sub(pattern, " ", body) for body in texts]


@fast_settings
@given(texts=edge_case_texts)
def test_single_pass_tokenization_matches_stepwise_pipeline(apply, texts):
    def tokenize_stepwise(col):
        raw_tokens = tokens.whitespace_tokens(text.blank_scan_noise(col))
        filtered_tokens = tokens.remove_short_tokens(
            tokens.remove_numeric_tokens(raw_tokens)
        )
        return tokens.remove_stop_words(filtered_tokens, STOP_WORDS)

    single_pass_tokens = apply(
        lambda col: tokens.remove_stop_words(
            tokens.extract_content_tokens(col), STOP_WORDS
        ),
        texts,
    )
    assert single_pass_tokens == apply(tokenize_stepwise, texts)


def test_handles_all_unicode_whitespace(apply):
    texts = [f"{chr(code)}a{chr(code) * 2}b {chr(code)}" for code in range(0x3100)]
    assert apply(text.collapse_whitespace, texts) == [
        " ".join(body.split()) for body in texts
    ]
    assert apply(text.trim, texts) == [body.strip() for body in texts]
    assert apply(measures.word_count, texts) == [len(body.split()) for body in texts]


@fast_settings
@given(texts=arbitrary_texts)
def test_repair_encoding_reverses_mojibake(apply, texts):
    assert apply(text.repair_encoding, list(map(garble, texts))) == texts


def test_repair_encoding_leaves_invalid_utf8_unchanged(apply):
    overlong = "\xc0\xaf"
    surrogate = "\xed\xa0\x80"
    out_of_range = "\xf4\x90\x80\x80"
    truncated = "a\xc3"
    texts = [overlong, surrogate, out_of_range, truncated, "\xe0\x80\x80"]
    assert apply(text.repair_encoding, texts) == texts


def test_compose_accents_matches_nfc_normalization(apply):
    texts = [
        unicodedata.normalize("NFD", chr(code)) + "ﬁ²" for code in range(0xC0, 0x2200)
    ]
    assert apply(text.compose_accents, texts) == [
        unicodedata.normalize("NFC", t) for t in texts
    ]
    assert apply(text.compose_accents, [None]) == [None]


def test_repair_until_stable_returns_pass_count(apply):
    garbled = "réu"
    for _ in range(9):
        garbled = garble(garbled)
    cases = {
        None: ("", 0),
        "réu": ("réu", 0),
        " réu": ("réu", 1),
        '{" réu "}': ("réu", 2),
        garbled: ("réu", 9),
        "{" * 300 + "voto" + "}" * 300: ("voto", 300),
    }
    assert list(map(tuple, apply(text.repair_until_stable, cases))) == list(
        cases.values()
    )


def test_repair_until_stable_matches_repeated_single_passes(spark, apply, small_corpus):
    train_rows = spark.read.parquet(f"{small_corpus}/train_pages.parquet").collect()
    bodies = EDGE_CASE_BODIES + [row.body for row in train_rows]
    texts, pass_counts = [body or "" for body in bodies], [0] * len(bodies)
    while (
        repaired := apply(lambda col: text.repair_encoding(text.unwrap(col)), texts)
    ) != texts:
        pass_counts = [
            count + (old != new)
            for count, old, new in zip(pass_counts, texts, repaired)
        ]
        texts = repaired
    assert list(map(tuple, apply(text.repair_until_stable, bodies))) == list(
        zip(texts, pass_counts)
    )


def test_strips_and_counts_case_numbers_and_dates(table):
    cases = {
        "de-\r\ncisão a-\nb-\nc 1-\n2": ("decisão abc 1- 2", 0, 0),
        "nº 0000001-02.2020.1.02.0003, 00000010220201020003.": ("nº , .", 2, 0),
        "000000102202010200031": ("000000102202010200031", 0, 0),
        "em 1/2/24 e 31.12.2024; 5 DE\nMARÇO de 2020": ("em e ;", 0, 3),
        "1/2.24 1/2/202 101/2/2024 5 de marco de 2020": (
            "1/2.24 1/2/202 101/2/2024 5 de marco de 2020",
            0,
            0,
        ),
    }
    stripped_df = cleaning.strip_case_numbers_dates(table(zip(cases), "text string"))
    assert list(map(tuple, stripped_df.collect())) == list(cases.values())


def test_duplicate_pages_do_not_count_as_boilerplate(table):
    pages = [(n, "igual\nfim", 0) for n in range(9)] + [
        (9 + n, f"SELO\n{n}", 0) for n in range(5)
    ]
    stripped_df = boilerplate.strip_repeated_lines(table([*pages, (14, "SELO", 0)]))
    expected = [(n, "igual\nfim", 0) for n in range(9)] + [
        (9 + n, str(n), 1) for n in range(5)
    ]
    assert sorted(map(tuple, stripped_df.collect())) == [*expected, (14, "SELO", 0)]


def test_preprocess_names_output_column_by_cleaning_level(table):
    pages_df = table([("O Voto",)], "ementa string")
    cleaned_df = cleaning.preprocess(pages_df, {"o"}, "Completa", "ementa")
    assert cleaned_df.first().asDict() == {"ementa": "O Voto", "body_completa": "voto"}


@pytest.mark.parametrize(
    ("level", "column"), [("media", "body"), ("basica", "missing"), ("basica", "id")]
)
def test_preprocess_rejects_invalid_arguments(table, level, column):
    with pytest.raises(ValueError):
        cleaning.preprocess(table([]), STOP_WORDS, level, column)


def test_long_inputs_do_not_cause_catastrophic_backtracking(table):
    long_texts = [
        "1" * 300_000,
        " " * 300_000 + "x",
        "a." * 150_000 + " @",
        '{"' + '""' * 150_000 + "}",
    ]
    cleaned_df = cleaning.clean_full(table(zip(long_texts), "body string"), STOP_WORDS)
    assert [row.body_completa for row in cleaned_df.collect()] == [""] * len(long_texts)
