"""Generators for small input tables with many nulls, ties, duplicates and malformed values.

All names, figures and corrupted text are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from macrofolio.sources.schemas import RAW_PROJECTS
from tests.support import MEMBERS, make_project, make_observation

EDGE_CASE_CODES = (
    *(None, "", " ", "NULL", "na", "ISO", "cntry_cd"),
    *(" aa", "xbb\u00a0", "\tAA", "ZZ", "XAA"),
)
EDGE_CASE_NAMES = (
    None,
    "",
    "valor",
    " Country_Name",
    "ALFONIA",
    "Alfo\u0301nia ",
    "Betalya",
    "Otra 🌍",
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "NA",
        "valor",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "1e999",
        "0",
        "-99",
        "1.",
        ".5",
    ),
    *(
        "12,5",
        "1 2,5",
        "\t7\n",
        "1.5d",
        "1_000",
        "1e2",
        "1,234,567.89",
        "US$ 1.234,5",
        "5%",
        "٣",
    ),
)
EDGE_CASE_PERIODS = (
    *(
        None,
        "",
        "FY2020",
        "2020.0",
        "2019 (p)",
        "2018 ",
        "2017\n",
        "2021Q3",
        "2021Q5",
        "2022-13",
    ),
    *("periodo", "0000", "20-21"),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        "ayer",
        "2020",
        "2020-01",
        "2020-02-30",
        "2020/01/15",
        " 2019-1-5 ",
        "15.01.2020",
    ),
    *(
        "2018-03-04T05:06:07.1234567Z",
        "2018-03-04 05:06+02:00",
        "2021-03-14 02:30:00",
        "1/2/ 202",
    ),
    *(
        "01/15/2020",
        "1/5/2019",
        "1/2/abcd",
        "1/2/ 2020",
        "1/2",
        "12/31/2020 12:00:00 AM",
    ),
    *("12/31/2020 01:30:00 pm", "1/31/2020 1:30:00 PM", "02/30/2020 12:00:00 AM"),
    *("12/31/2020 13:30:00", "12/31/2020 13:30:00 PM"),
)
EDGE_CASE_LABELS = (None, "", " ", "implementación", "Implementacio\u0301n", "Ａ", "😀")
EDGE_CASE_TITLES = (None, "", " ", " obra\t1 ", "Óbra 1")
EDGE_CASE_BODIES = (
    *(
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        '[{"oper_num": "D1"}]',
        '{"oper_num": "D1"',
    ),
    *(
        "{'oper_num': 'D1'}",
        '{"oper_num": "D1"} trailing',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
    ),
)
EDGE_CASE_FIELDS = ({"totl_cost_orig": 12.5}, {"sts_cd": [1, {"a": True}], "x": 1})
EDGE_CASE_LINES = (
    *(
        None,
        "",
        "END OF EXPORT",
        "a,b,c,d",
        "a,b,c,d,e,f",
        'a"b,XAA,2020,,1',
        '"a"b,XAA,2020,,1',
    ),
    *(
        '"open,XAA,2020,,1',
        ' "a",XAA,2020,,1',
        "name,code,period,date,value",
        'a,"",,,""',
    ),
    '"Say ""hi"",\nthere", xaa ,2020,,"1,5"',
)
STATUSES = ("Preparación", "Implementación", "Implementación", "Cerrado", "Cancelado")
ECONOMIES = ("XAA", "XBB", "XZZ", *(f"XAA-{area:05d}" for area in range(7)))
LOAD_TIMESTAMPS = tuple(
    datetime(2025, month, day) + timedelta(minutes=minutes)
    for month, day in ((2, 3), (4, 1), (8, 9), (11, 24), (12, 1))
    for minutes in (0, 30, 61)
)


class _MessyDataGenerator(random.Random):
    def mostly(
        self,
        clean_value: object,
        edge_cases: Sequence[str | None],
        noise_rate: float = 0.12,
    ) -> str | None:
        return (
            self.choice(edge_cases) if self.random() < noise_rate else str(clean_value)
        )

    def with_repeats(self, rows: Sequence[tuple]) -> list[tuple]:
        rows = [*rows, *self.choices(rows, k=len(rows) // 10)]
        return self.sample(rows, len(rows))


def _generate_projects(rng: _MessyDataGenerator, count: int) -> Iterator[tuple]:
    for _ in range(count):
        code, _, name = rng.choice([MEMBERS[0], *MEMBERS])
        year = rng.randint(2008, 2024)
        cost = rng.choice([100, rng.randint(1, 9999)])
        yield make_project(
            rng.mostly(
                f"P{rng.randrange(count // 2)}", (None, "", "p1", "HOT", "HOT", "HOT")
            ),
            rng.choice(LOAD_TIMESTAMPS),
            oper_nm=rng.mostly(f"Obra {rng.randrange(12)}", EDGE_CASE_TITLES),
            apprvl_dt=rng.mostly(f"{year}-06-1{rng.randrange(2)}", EDGE_CASE_DATES),
            sign_dt=rng.mostly(
                f"{year}-0{rng.randint(5, 9)}-11 23:00:00", EDGE_CASE_DATES
            ),
            cntry_cd=rng.mostly(code, EDGE_CASE_CODES),
            cntry_nm=rng.mostly(name, EDGE_CASE_NAMES, 0.4),
            publc_sts_nm=rng.mostly(rng.choice(STATUSES), EDGE_CASE_LABELS),
            sector_nm=rng.mostly(
                rng.choice(["Agua", "Salud", "Vías"]), EDGE_CASE_LABELS
            ),
            subsector_nm=rng.mostly("Pozos", EDGE_CASE_LABELS),
            opertyp_nm=rng.mostly("Préstamo", EDGE_CASE_LABELS),
            orig_apprvd_useq_amnt=rng.mostly(cost - 20, EDGE_CASE_NUMBERS),
            totl_cost_orig=rng.mostly(cost, EDGE_CASE_NUMBERS),
            loc_cntrprt=rng.mostly(rng.choice([20, 21, 22]), EDGE_CASE_NUMBERS),
            envmntl_clssfctn_cd=rng.mostly("B", EDGE_CASE_LABELS),
        )


def _generate_observations(
    rng: _MessyDataGenerator, is_price: bool, years: range
) -> Iterator[tuple]:
    for economy_index, code in enumerate(ECONOMIES):
        level = 50.0
        for year in years:
            level = (
                level * rng.choice([1.02, 1.05, 1.3])
                if is_price
                else rng.uniform(2, 20)
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3, 6])):
                code_variant = rng.choice([code, "AA"]) if code == "XAA" else code
                yield make_observation(
                    rng.mostly(code_variant, EDGE_CASE_CODES, 0.06),
                    rng.mostly(year, EDGE_CASE_PERIODS),
                    rng.mostly(
                        round(level * rng.choice([1, 1, 1.01]), 2), EDGE_CASE_NUMBERS
                    ),
                    rng.mostly(f"{year}-12-31", EDGE_CASE_DATES, 0.4),
                    rng.mostly("Lugar", EDGE_CASE_NAMES, 0.06),
                    rng.choice(LOAD_TIMESTAMPS),
                )
            if economy_index % 4 == 1 and year > 2020:
                for month in range(1, 13):
                    value = round(level * (1 + math.sin(month) / 50), 2)
                    yield make_observation(
                        code,
                        f"{year}-{month:02d}",
                        value,
                        loaded=rng.choice(LOAD_TIMESTAMPS),
                    )


def _documents(rng: _MessyDataGenerator, count: int) -> Iterator[tuple]:
    """Yield valid JSON documents that pass the audit, followed by malformed ones."""
    for index, (*values, loaded_at) in enumerate(_generate_projects(rng, count)):
        fields = dict(
            rng.sample(list(zip(RAW_PROJECTS.text_columns, values)), len(values) - 1)
        )
        fields |= rng.choice([{}, {}, *EDGE_CASE_FIELDS])
        fields |= {
            "oper_num": f"P{index * 3}",
            "cntry_cd": fields.get("cntry_cd") or "AA",
        }
        yield json.dumps(fields, ensure_ascii=index % 2 == 0), loaded_at
    yield from ((body, LOAD_TIMESTAMPS[0]) for body in EDGE_CASE_BODIES)


def _generate_lines(rng: _MessyDataGenerator) -> Iterator[tuple]:
    for dataset in ("cpi", "unemployment"):
        for name, *values, loaded_at in _generate_observations(
            rng, dataset == "cpi", range(2019, 2026)
        ):
            fields = [
                f'"{value}"' if value else "" for value in (name or "Lugar", *values)
            ]
            yield rng.mostly(dataset, ("CPI", "gdp"), 0.03), ",".join(fields), loaded_at
        yield from ((dataset, line, LOAD_TIMESTAMPS[0]) for line in EDGE_CASE_LINES)


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for the three raw tables and the two feeds, keyed by table name."""
    rng = _MessyDataGenerator(seed)
    years = range(2006, 2025)
    tables = {
        "raw_projects": _generate_projects(rng, 900),
        "raw_cpi": _generate_observations(rng, True, years),
        "raw_unemployment": _generate_observations(rng, False, years),
        "project_documents": ((n, *row) for n, row in enumerate(_documents(rng, 200))),
        "indicator_lines": ((n, *row) for n, row in enumerate(_generate_lines(rng))),
    }
    return {name: rng.with_repeats(list(rows)) for name, rows in tables.items()}
