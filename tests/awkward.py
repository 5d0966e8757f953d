"""Small edge-case versions of all tables, with far more malformed data than real extracts have.

All data here, including the corrupted text, is synthetic.
"""

import csv
import io
import unicodedata
from datetime import date, datetime, timezone
from itertools import cycle
from random import Random

from gurney.schemas import METRICS, OCCUPANCY, RAW_INSTALLATION, RAW_REGION
from tests.building import DATE_LABELS, day, make_report_table, make_report_line

LARGE_ID = 2**53 + 1
NAMES = (
    "Hôpital de l'Anse",
    "HOPITAL DE L’ANSE",
    unicodedata.normalize("NFD", "Hôpital de l'Anse"),
    "Hôpittal de l'Anse",
    "Hôpittal de l'Ansse",
    'Pavillon "Nord", aile B',
    " Clinique\\du Lac ",
    "Maison\r\nde\nsanté",
    "00412",
    "#1",
    "---",
    "Ｚ plein",
    "𝒜 hors plan",
    "Sous-total",
    "Total (01) Rive-Est",
    "TOTAL (02) Vallée",
    "total (07) Monts",
    " Total en retrait",
)
REGION_CODES = ("01", "01", "01", "1", "02", "07", "7", "09", "x", "")
NUMERIC_EDGE_CASES = (
    None,
    "",
    " 7 ",
    "\u00a012\n",
    "+3",
    "-4",
    "007",
    "999999999",
    "-999999999",
    "N/D",
)
INVALID_NUMBERS = (
    "12.5",
    "1 234",
    "85%",
    "n/d",
    "1234567890",
    "٣",
    "-",
    "1e3",
    "12\n3",
)
INVALID_DATES = (
    "2025-02-29",
    "2025-6-02",
    " 2025-06-02",
    "2025-06-02\n",
    "2025-00-09",
    "unknown-date",
    "",
)
LOAD_DATES = (date(2025, 12, 5), date(2025, 12, 12), date(2025, 12, 19))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    random = Random(seed)
    raw_installation = _generate_raw_installation(random)
    raw_region = _generate_raw_region(random)
    return {
        "dim_region": [
            ("01", "Rive-Est"),
            ("02", "Vallée"),
            ("07", "Rive-Est"),
            ("11", "Déserte"),
        ],
        "dim_installation": _generate_installations(random),
        "fact_ed_daily": _generate_facts(random),
        "raw_installation": raw_installation,
        "raw_region": raw_region,
        "extract_files": _generate_files(random, raw_installation, raw_region),
        "report_pages": _generate_pages(random),
        "staging_batches": [
            (random.choice(LOAD_DATES), *row) for row in raw_installation
        ],
        "date_corrections": _generate_corrections(random, raw_installation),
        "merge_decisions": _generate_decisions(random),
    }


def _maybe_edge_case(random: Random, default, *edge_cases, share: float = 0.15):
    return random.choice(edge_cases) if random.random() < share else default


def _generate_number(random: Random) -> str | None:
    return _maybe_edge_case(
        random,
        str(random.randrange(4)),
        *NUMERIC_EDGE_CASES,
        *INVALID_NUMBERS,
        share=0.3,
    )


def _generate_dates(random: Random) -> tuple[str, str]:
    default_dates = str(day(random.randrange(0, 30, 3))), str(
        day(random.randrange(14, 43, 7))
    )
    out_of_order_dates = (
        ("2026-12-30", "2026-01-05"),
        ("2024-02-29", "2024-01-08"),
        ("2026-01-09", "2026-01-05"),
    )
    return tuple(
        _maybe_edge_case(random, text, *INVALID_DATES, share=0.08)
        for text in _maybe_edge_case(random, default_dates, *out_of_order_dates)
    )


def _installation_ids() -> list[int]:
    return [55, *range(1, len(NAMES) - 2), LARGE_ID, LARGE_ID + 1]


def _generate_installations(random: Random) -> list[tuple]:
    region_codes = ("01", "01", "01", "02", "07", "09", None)
    return [
        (installation_id, name, random.choice(region_codes), stretchers)
        for installation_id, name, stretchers in zip(
            _installation_ids(), NAMES, cycle((8, 0, None, 3, 20, 20))
        )
    ]


def _generate_facts(random: Random) -> list[tuple]:
    facts = []
    for installation_id, name in [
        *zip(_installation_ids(), NAMES),
        (LARGE_ID + 7, "orphan"),
    ]:
        is_total = int(name.lower().startswith("total"))
        n_days = (
            60
            if is_total or installation_id == 55
            else random.choice((0, 1, 3, 45, 60, 60, 60))
        )
        value_range = random.choice((1, 4, 30, 30))
        for day_offset in range(n_days):
            for metric in (*METRICS, _maybe_edge_case(random, METRICS[0], "autre", "")):
                for _ in range(
                    4 if installation_id == 55 else _maybe_edge_case(random, 1, 0, 2)
                ):
                    value = random.randrange(value_range) + (
                        95 if metric == OCCUPANCY else 0
                    )
                    value = (
                        None
                        if day_offset == 20
                        else _maybe_edge_case(random, value, None, None, -2, 70_000)
                    )
                    total_flag = _maybe_edge_case(
                        random, is_total, None, 1 - is_total, share=0.03
                    )
                    facts.append(
                        (installation_id, day(day_offset), metric, value, total_flag)
                    )
    random.shuffle(facts)
    # Add a date range around the end of September, after a long gap in the data.
    facts += [
        (installation_id, fact_date + (day(118) - day(0)), *rest)
        for installation_id, fact_date, *rest in facts
        if fact_date < day(9)
    ]
    return [(LARGE_ID + 3 * i, *fact) for i, fact in enumerate(facts)]


def _generate_raw_installation(random: Random) -> list[tuple]:
    names = (
        *NAMES,
        "Hopital de l'Anses",
        "Hôpital de la Baie",
        "Pavilon Nord aile C",
        "",
        "+",
    )
    rows = []
    for _ in range(3000):
        observation_date, extraction_date = _generate_dates(random)
        rows.append(
            (
                random.choice(REGION_CODES),
                random.choice(("Rive-Est", "RIVE EST", "Vallée", "Vallée", None)),
                random.choice(names),
                _generate_number(random),
                observation_date,
                _maybe_edge_case(
                    random, random.choice(METRICS[::4]), *METRICS, "autre"
                ),
                _generate_number(random),
                random.choice(("True", "False", "False", "TRUE", "true", "")),
                extraction_date,
            )
        )
    return rows + random.sample(rows, 300)


def _generate_corrections(random: Random, raw_installation: list) -> list[tuple]:
    corrections = []
    for i, (_, _, name, _, observation_date, *_, extraction_date) in enumerate(
        raw_installation[:2000] * 2
    ):
        corrected_dates = [
            _maybe_edge_case(random, text, None, share=0.3)
            for text in reversed(_generate_dates(random))
        ]
        corrections.append(
            (
                LARGE_ID + i * random.choice((1, -1)),
                name,
                extraction_date,
                observation_date,
                *corrected_dates,
            )
        )
    return corrections


def _generate_decisions(random: Random) -> list[tuple]:
    ids = [*_installation_ids(), LARGE_ID + 7]
    pairs = [random.choices(ids, k=2) for _ in range(14)]
    pairs += [pairs[0][::-1], pairs[1], [55, 55], [55, 3]]
    return [
        (LARGE_ID + i, *pair, random.choice((None, day(0))))
        for i, pair in enumerate(pairs)
    ]


def _generate_raw_region(random: Random) -> list[tuple]:
    regions = (
        "(01) Rive-Est",
        "réseau (1) (02) (07)",
        "TOTAL (01)",
        "Sans code",
        "(٠٧) Monts",
    )
    rows = []
    for _ in range(1000):
        observation_date, extraction_date = _generate_dates(random)
        metric = random.choice(METRICS[::4])
        rows.append(
            (
                random.choice(regions),
                _generate_number(random),
                observation_date,
                metric,
                _generate_number(random),
                extraction_date,
            )
        )
    return rows + random.sample(rows, 100)


def _generate_files(
    random: Random, raw_installation: list, raw_region: list
) -> list[tuple]:
    extracts_by_type = {
        "installation": (RAW_INSTALLATION.names, raw_installation),
        "region": (RAW_REGION.names, raw_region),
    }
    malformed_lines = (
        'a"b,1,2,3,4,5',
        '"a"b,1,2,3,4,5',
        '"a,1,2,3,4,5',
        ",,,,,",
        '"",""""," ",,"a,",',
        " ",
    )
    files = []
    for file_id in range(60):
        extract_type = random.choice(list(extracts_by_type))
        header, rows = extracts_by_type[extract_type]
        line_ending = random.choice(("\n", "\r\n"))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            delimiter=_maybe_edge_case(random, ",", ";"),
        )
        writer.writerows(
            [header, *random.sample(rows, 20), header, [], rows[0][1:], rows[0] * 2]
        )
        content = (
            _maybe_edge_case(random, "", "\ufeff", "\ufeff", "\n")
            + buffer.getvalue()
            + line_ending.join(malformed_lines)
        )
        content = content[
            : _maybe_edge_case(
                random, None, 0, 30, len(",".join(header)), 300, share=0.3
            )
        ]
        path_index = random.randrange(20)
        default_path = f"{'nno'[path_index % 3]}/by_{extract_type}_2025-12-{path_index // 2 * 4:02}.csv"
        path = _maybe_edge_case(
            random, default_path, f"by_{extract_type}_/a", "by_region_"
        )
        landed_at = datetime(2026, 1, random.randint(1, 2), tzinfo=timezone.utc)
        files.append((LARGE_ID + file_id, path, landed_at, content))
    return files


def _generate_pages(random: Random) -> list[tuple]:
    report_date_texts = (
        "Mise à jour : 9 février 2026",
        "Mise à jour : 9 février 2026",
        "Mise à jour:16\nFÉVRIER\u202f2026 à 9 h",
        "Mise à jour\u00a0: 5 Janvier 2026\nMise à jour : 6 mars 2026",
        "Mise à jour : 1er mars 2026\nMise à jour : 04 AOÛT 2024",
        "Mise à jour : 30 février 2026",
        "Mise à jour : 9 brumaire 2025",
        "MISE À JOUR : 9 février 2026",
        None,
    )
    headings = (
        "Région (07)\n Monts \nsuite",
        "(123) (02)Vallée",
        "(02) ",
        "(02)\n",
        "Légende",
        None,
    )
    labels = (
        DATE_LABELS[:6],
        (),
        ("29/12", "30/12", "31/12", "01/01", "02/01", "03/01", "04/01", "05/01"),
        ("26/02", "27/02", "28/02", "29/02", "30/02", "01/03 dim", "02/13"),
    )
    edge_case_lines = (
        None,
        [],
        make_report_line(None),
        make_report_line(" \n"),
        make_report_line("MISE À JOUR"),
        make_report_line("Court", {1: "x"}, 44),
    )

    def generate_data_line() -> list:
        cells = {
            i: _maybe_edge_case(random, str(random.randrange(9)), *NUMERIC_EDGE_CASES)
            for i in range(1, 45)
        }
        cells[random.randrange(1, 47)] = _maybe_edge_case(
            random, "1", *INVALID_NUMBERS, share=0.04
        )
        return make_report_line(
            random.choice((*NAMES, "Sources-Vives", "MSSS")),
            cells,
            random.choice((45, 47)),
        )

    pages = []
    for report_no in range(40):
        for page_no in range(_maybe_edge_case(random, 1, 2, share=0.1), 5):
            lines = [
                _maybe_edge_case(
                    random, generate_data_line(), *edge_case_lines, share=0.3
                )
                for _ in range(4)
            ]
            heading = _maybe_edge_case(random, "(01) Rive-Est", *headings, share=0.4)
            table = make_report_table(
                heading,
                *lines,
                labels=_maybe_edge_case(random, DATE_LABELS, *labels, share=0.4),
            )
            tables = _maybe_edge_case(
                random, [table, [["x"]]], None, [], [None], [[]], [[None]], [table[:3]]
            )
            pages.append(
                (f"r{report_no}", page_no, random.choice(report_date_texts), tables)
            )
    pages += random.sample(pages, 30)
    random.shuffle(pages)
    return pages
