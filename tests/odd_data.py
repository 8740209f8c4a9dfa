"""Small test tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import datetime
import random
from decimal import Decimal

from duebook.operators.extracts import HEADER
from duebook.sources.csv_files import BYTE_ORDER_MARK
from duebook.sources.schemas import SOURCE_RECORD
from tests.builders import FIRST_SENT_AT, make_receivable

MAX_AMOUNT = "9999999999999999.99"

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    "NULL",
    "fee",
    "a,b",
    '"',
    '""',
    'say "when", twice',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "windows\r\nlines",
    "carriage\rreturn",
    "ends with a return\r",
    "\n",
    "#hash",
    "zero\0byte",
    BYTE_ORDER_MARK + "marked",
    "BUZ\N{LATIN CAPITAL LETTER O WITH ACUTE}N",
    "BUZO\N{COMBINING ACUTE ACCENT}N",
    "\N{RECEIPT} \N{N-ARY SUMMATION}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    'long, "long" ' * 400,
]

# (billed, paid, outstanding) amounts covering band boundaries, rounding ties, and invalid and extreme values.
EDGE_CASE_AMOUNTS = [
    ("999.99", "999.99", 0),
    (1000, 250, 750),
    (5000, 0, 5000),
    (20000, 20000, 0),
    ("19999.99", "0.01", "19999.98"),
    (32, 1, 31),
    (-32, 1, -33),
    (32, -1, 33),
    (0, 0, 0),
    (0, 5, -5),
    (100, 120, -20),
    (100, 50, "49.99"),
    (100, 50, "49.98"),
    (-1, 0, -1),
    ("-0.99", "-0.99", 0),
    (100000, "100004.99", "-4.99"),
    (100000, 100005, -5),
    (100000, "-4.99", "100004.99"),
    (1, "0.95", "0.05"),
    (1, "0.85", "0.15"),
    ("3200000000000000.32", "100000000000000.01", "3100000000000000.31"),
    ("0.01", MAX_AMOUNT, "-" + MAX_AMOUNT),
    (MAX_AMOUNT, MAX_AMOUNT, MAX_AMOUNT),
    (MAX_AMOUNT, 1, MAX_AMOUNT),
]
EDGE_CASE_DATES = [
    0,
    -20240101,
    20230229,
    20240229,
    20240230,
    20241301,
    20240100,
    15032023,
    19991231,
    20240320,
    2**31 - 1,
]
EDGE_CASE_CUTOFFS = [
    (2024, 2, 30),
    (2024, 13, 1),
    (0, 1, 1),
    (10000, 1, 1),
    (2024, 2, 101),
    (-2024, 3, 1),
    (2024, 2, 29),
]

VALID_LINE = "L,LIBRETA,7001,10,FEE,100.00,40.5,59,20240101,20240201,2024,4,15"
EDGE_CASE_LINES = [
    "",
    "\r",
    " ",
    BYTE_ORDER_MARK,
    HEADER,
    HEADER.upper(),
    BYTE_ORDER_MARK + HEADER + "\r",
    BYTE_ORDER_MARK * 2 + HEADER,
    BYTE_ORDER_MARK + VALID_LINE + "\r",
    VALID_LINE + "\r\r",
    VALID_LINE + "\N{LINE SEPARATOR}",
    VALID_LINE + ",",
    VALID_LINE.rpartition(",")[0],
    "," * 12,
    ",".join(['""'] * 13),
    ",".join(f'"{field}"' for field in VALID_LINE.split(",")),
    *(
        VALID_LINE.replace("FEE", name)
        for name in ('"open', 'in"side', '"a"b', ' "a"', '"a""', '""""', '"a,""b"""')
    ),
    *(
        VALID_LINE.replace("FEE", name)
        for name in ("a\\", '"a\\"', " a ", '"' + 'x,""' * 5000 + '"')
    ),
    *(
        VALID_LINE.replace("7001", account)
        for account in (str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 50 + "7")
    ),
    *(
        VALID_LINE.replace("7001", account)
        for account in ("+7", " 7", "7.0", "-", "-0")
    ),
    VALID_LINE.replace("7001", "\N{ARABIC-INDIC DIGIT SEVEN}"),
    *(
        VALID_LINE.replace("40.5", paid)
        for paid in ("40.", ".5", "4.123", "1e3", '"40,5"', "NaN", "0" * 50 + "1.5")
    ),
    *(
        VALID_LINE.replace("40.5", paid)
        for paid in (MAX_AMOUNT, "-" + MAX_AMOUNT, "1" + "0" * 16)
    ),
    *(
        VALID_LINE.replace(",4,15", cutoff)
        for cutoff in (",2,30", ",,", f",{2**31 - 1},-1", f",{2**31},x")
    ),
]


def make_edge_case_tables(n_rows: int = 400, seed: int = 7) -> dict[str, list[dict]]:
    """Generate the five input tables with skewed keys.

    One account, one type and one receivable's messages each make up about a third of their table.
    """
    rng = random.Random(seed)
    ledger = [_make_edge_case_receivable(rng, id_cxc) for id_cxc in range(-2, n_rows)]
    ledger += [
        row | {"id_cxc": row["id_cxc"] + 2**40} for row in rng.sample(ledger, 30)
    ]
    ledger.append(dict.fromkeys(SOURCE_RECORD.names) | {"id_cxc": 2**63 - 1})

    feed = [
        _make_edge_case_receivable(
            rng, 5 if rng.random() < 0.3 else rng.randrange(n_rows + 60)
        )
        | {
            "feed_seq": feed_seq,
            "sent_at": FIRST_SENT_AT + datetime.timedelta(hours=rng.randrange(60)),
        }
        for feed_seq in range(-3, n_rows)
    ]
    feed += rng.choices(feed, k=40)
    rng.shuffle(feed)

    lines = [
        {"file_name": file_name, "line_no": 2 * i + 1, "line_text": text}
        for file_name in (
            "b.csv",
            "B.csv",
            "\N{RECEIPT}.csv",
            "\N{FULLWIDTH LATIN CAPITAL LETTER A}.csv",
        )
        for i, text in enumerate(
            rng.sample([*EDGE_CASE_LINES, *[VALID_LINE] * 5], len(EDGE_CASE_LINES) + 5)
        )
    ]

    boundary_scores = [
        None,
        *map(Decimal, ("0", "0.1999", "0.2", "0.4", "0.5", "0.5", "0.6", "0.8", "1")),
    ]
    prior_scores = [
        {
            "id_cxc": id_cxc,
            "prob_pago": rng.choice(
                [rng.choice(boundary_scores), Decimal(rng.randrange(10001)) / 10000]
            ),
        }
        for id_cxc in rng.sample(range(n_rows + 20), n_rows - 20)
    ]

    def make_trial_score(model_name: str, fold: int, score) -> dict:
        return {
            "id_cxc": rng.randrange(n_rows + 20),
            "modelo": model_name,
            "fold": fold,
            "score": score,
        }

    tied_or_invalid_scores = [
        0.0,
        -0.0,
        0.5,
        0.5,
        1.0,
        None,
        -1.0,
        float("nan"),
        float("inf"),
        1.0000001,
    ]
    trial_scores = [
        make_trial_score("smooth", rng.randrange(4), rng.random())
        for _ in range(n_rows)
    ]
    trial_scores += [
        make_trial_score("Smooth", rng.randrange(4), rng.choice(tied_or_invalid_scores))
        for _ in range(n_rows)
    ]
    trial_scores += [
        make_trial_score("constant", rng.randrange(3), 0.3) for _ in range(40)
    ]
    trial_scores += [
        make_trial_score("failed", 0, None),
        {"id_cxc": 1, "modelo": "", "fold": 7, "score": 0.25},
    ]
    return {
        "ar_ledger": ledger,
        "ar_feed": feed,
        "ar_extract_lines": lines,
        "ar_prior_scores": prior_scores,
        "ar_trial_scores": trial_scores,
    }


def _make_edge_case_receivable(rng: random.Random, id_cxc: int) -> dict:
    def maybe_edge_case(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    billed = Decimal(rng.randrange(1, 3_000_000)) / 100
    paid = rng.choice([billed, billed, 0, round(billed / 3, 2)])
    row = make_receivable(
        id_cxc,
        *maybe_edge_case(EDGE_CASE_AMOUNTS, (billed, paid)),
        cutoff=maybe_edge_case(EDGE_CASE_CUTOFFS, (2024, 3, rng.randrange(1, 6))),
        num_cta=maybe_edge_case([0], rng.choice([-1, 10**18 - 1, *range(1, 70)])),
        cod_apli_prod=maybe_edge_case(["Q", "l", ""], "L"),
        descri_cod_apli_prod=maybe_edge_case(EDGE_CASE_TEXTS, "LIBRETA"),
        cod_trn=maybe_edge_case([9, 100, -1], 10),
        descri_cod_trn=maybe_edge_case(EDGE_CASE_TEXTS, "FEE"),
        f_creacion=maybe_edge_case(
            EDGE_CASE_DATES, 20230001 + 100 * rng.randrange(1, 13) + rng.randrange(3)
        ),
        f_ultimo_pago=maybe_edge_case(EDGE_CASE_DATES, 20240101 + rng.randrange(31)),
    )
    return row | {name: None for name in SOURCE_RECORD.names if rng.random() < 0.04}
