"""A small corpus of edge-case rows. All texts, addresses and encoding errors are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import garble, write_corpus

BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"

EDGE_CASE_BODIES = [
    None,
    "",
    " \t\xa0\n",
    "NA",
    "null",
    "{}",
    '{"}',
    '{""}',
    '{"""}',
    "{{voto}}",
    ' \N{EM SPACE}{ " voto, ""vencido"" \\n " } \x1c',
    '{"tipo": "voto"}',
    '{"sem fim',
    garble('{"Decisão de fls. 7 NÃO mantida, nem sem LEI_8080 e ARTIGO_007."}'),
    garble(garble('{"acórdão"}')),
    garble("união") + " réu",
    garble("união à"),
    garble("ação")[:-2],
    "Re\N{COMBINING ACUTE ACCENT}u § 5º intime-se 4÷2 straße lingüiça ﬁm x² ½",
    f"{BOLD_A}voto {BOLD_A}fls. 3 {BOLD_A}{BOLD_A} \N{LOWER LEFT FOUNTAIN PEN}voto ٣٧ １２ ٣v",
    "\N{MATHEMATICAL BOLD DIGIT ONE}lei_1 lei_12i4 lei_٣ (lei_2)",
    "ver HTTPS://exemplo.test/a, xWWW.exemplo.test www. joão@exemplo.test. a@b a@b.c-d@e.f",
    "fls. 12/15 fls. 12v f.l.s. 9 PG7 flácido pgr áfl. 3 pág. 3 fl.",
    "0000001-02.2020.1.02.0003 00000010220201020003 1/2/24 1/2.24 5 DE MARÇO de 2020 101/2/2024",
    f"de-\ncisão re-\r\ncurso 1-\n2 a-\nb-\nc {BOLD_A}-\nb",
    "voto\N{ZERO WIDTH SPACE}final\x85lido\N{NARROW NO-BREAK SPACE}Oi... Já?! (STF) A 1234",
    'a "quoted", back\\slash\\" #hash',
    " ".join(f"palavra{number % 97}" for number in range(900)),
]

_CLASS_TERMS = {
    0: ["turma", "unânime", "relator"],
    1: ["agravo", "agravos", "seguimento"],
    3: ["união", "fazenda", "violação"],
    4: ["autor", "pedido", "benefício"],
}
_COMMON_TERMS = [
    "de",
    "a",
    "não",
    "recurso",
    "recursos",
    "lei_8080",
    "federal",
    "processo",
    "voto",
    "12",
]


def generate_page_text(rng: random.Random, category: int) -> str:
    """Generate random page text weighted towards the terms of the given class."""
    words = (
        _COMMON_TERMS
        + _CLASS_TERMS[category] * 2
        + _CLASS_TERMS[rng.choice(list(_CLASS_TERMS))]
    )
    return " ".join(rng.choices(words, k=rng.randint(10, 30)))


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write a corpus with no class 2, one body in a third of the rows, and ids beyond 32 bits."""
    rng = random.Random(1)
    categories = [-1, 0, 1, 3, 4, 9, -2, None]
    pages = [
        (body, categories[index % 5]) for index, body in enumerate(EDGE_CASE_BODIES * 2)
    ]
    pages += [(body, 0) for body in EDGE_CASE_BODIES]
    pages += [
        (generate_page_text(rng, category), category)
        for category in rng.choices([0, 1, 3, 4], [1, 2, 6, 2], k=90)
    ]
    pages += [
        (f"PODER JUDICIÁRIO \r\n\n{generate_page_text(rng, 4)}\nPODER JUDICIÁRIO", 4)
        for _ in range(5)
    ]
    pages += [("PODER JUDICIÁRIO\n", 1), ("PODER JUDICIÁRIO\nPODER JUDICIÁRIO", 1)]
    duplicated_body = garble(f'{{"CÓPIA\n{generate_page_text(rng, 3)}"}}')
    pages += [(duplicated_body, rng.choice(categories)) for _ in range(len(pages) // 2)]
    ids = rng.sample([*range(-5, 400), *range(2**40, 2**40 + 50)], len(pages))

    start = datetime(2024, 3, 1, 23, 30)
    feed = [
        (
            index,
            rng.choice([*ids[:10], 900, 901, 902]),
            rng.choice(
                [
                    *EDGE_CASE_BODIES,
                    duplicated_body,
                    duplicated_body,
                    generate_page_text(rng, 1),
                ]
            ),
            rng.choice(categories),
            rng.choice([None, start, start + timedelta(hours=1)]),
            start + timedelta(hours=rng.choice([2, 24, 25, 400])),
        )
        for index in range(70)
    ]
    vocabulary = _COMMON_TERMS[2:] + [
        word for words in _CLASS_TERMS.values() for word in words
    ]
    return write_corpus(
        data_dir,
        train_pages=[(page_id, *page) for page_id, page in zip(ids, pages)],
        test_pages=enumerate(
            [
                *EDGE_CASE_BODIES,
                None,
                *(generate_page_text(rng, category) for category in _CLASS_TERMS),
            ]
        ),
        submission_template=[
            (0, 0),
            (1, None),
            (2, -1),
            (3, 1),
            (3, 1),
            (99, 1),
            (99, 7),
            (4, 4),
        ],
        page_feed=feed + feed[:9],
        word_forms=[
            ("recursos", "recurso", "NOUN", 3),
            ("recursos", "recursar", "VERB", 2),
            ("recursos", "recursar", "VERB", 2),
            ("recurso", "recursar", "VERB", None),
            ("recurso", "recurso", "NOUN", -1),
            ("voto", "voto", "NOUN", 5),
            ("voto", "votar", "VERB", 5),
            ("a", "a", "DET", None),
            ("a", "a", "ADP", None),
        ],
        word_vectors=[
            (word, [rng.gauss(0, 1) for _ in range(32)]) for word in vocabulary
        ],
        corpus_files=[
            (
                1,
                "train",
                'Id,Body,Category\n1,"voto, ""de"" agravo",3\n1,,3\n2,fora,9\nx,y,1\n',
            ),
            (-2, "submission", "Id,Category\r\n1,\r\n"),
            (3, "train", None),
        ],
    )
