"""Edge-case rows for every rule. All patients, codes and malformed files here are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortloom.sources import schemas

BOM = "\N{BYTE ORDER MARK}"
NAN, INF = float("nan"), float("inf")
LEAP_CASE = 1
UNREGISTERED_CASE = 2
BUSY_CONTROL = 3
SILENT_CONTROL = -4
HUGE_ID = 2**63 - 1

EDGE_CASE_DATES = [
    "29/02/2020",
    "28/02/2015",
    "27/02/2015",
    "1/3/2020",
    "29/02/2019",
    "01/01/0000",
    "01/01/0999",
    "10/10/1582",
    "01/02/2018\n",
    " 1/02/2018",
    "1T/02/2018",
    "01/02/18",
    "001/02/2018",
    "01/02/+018",
    "01-02-2018",
    "\N{FULLWIDTH DIGIT ONE}/02/2018",
    "",
    None,
]
EDGE_CASE_VALUES = [NAN, INF, -INF, 1e39, 3e38, -0.0, 0.0, 1e-50, 2.0, 42.0, 43.0, None]
EDGE_CASE_TEXTS = [
    'say "when", then\r\nstop\\',
    "",
    " padded ",
    "NULL",
    "#1",
    "two\nlines",
]


def _format_day_offset(offset: int) -> str:
    return f"{date(2016, 1, 1) + timedelta(offset):%d/%m/%Y}"


def _build_patient_tables() -> dict[str, list[dict]]:
    patient_ids = (
        LEAP_CASE,
        UNREGISTERED_CASE,
        BUSY_CONTROL,
        SILENT_CONTROL,
        HUGE_ID,
        6,
    )
    birth_dates = [datetime(2019, 7, 1), None, *[datetime(1950, 7, 1)] * 4]
    base_patient = {"e_pracid": 7, "gender": 1, "yob": 1950}
    base_case = {
        "pancreas": 1,
        "gender": "male",
        "cancerdate": "29FEB2020",
        "ageatindex": 69.5,
    }
    patients = [
        {
            **base_patient,
            "e_patid": patient_id,
            "gen_ethnicity": text,
            "dobdate": birth_date,
        }
        for patient_id, text, birth_date in zip(
            patient_ids, EDGE_CASE_TEXTS, birth_dates
        )
    ]
    return {
        "patients": [*patients, {**base_patient, "e_patid": 7, "yob": 2**31 - 1}],
        "predefined_cases": [
            {**base_case, "epatid": LEAP_CASE, "smokingstatus": ""},
            {**base_case, "epatid": UNREGISTERED_CASE, "smokingstatus": '"'},
            {**base_case, "epatid": 7, "ageatindex": NAN},
        ],
        "cancer_registry": [
            {
                "epatid": LEAP_CASE,
                "site": "pancreas",
                "cancerdate": datetime(2020, 2, 29, 13, 30),
            },
            {"epatid": LEAP_CASE, "site": "pancreas"},
            {
                "epatid": LEAP_CASE,
                "site": "liver",
                "cancerdate": datetime(2010, 12, 31),
            },
            {"epatid": LEAP_CASE, "site": "liver", "cancerdate": datetime(2019, 1, 1)},
        ],
    }


def _build_code_tables() -> dict[str, list[dict]]:
    rule = {
        "identifiertype": "MedicalTerm",
        "identifier": "CRP",
        "conversionfactor": 2,
        "validmin": 0,
        "validmax": 80,
    }
    return {
        "codelists": [
            {"medicalterm": "CRP", "medcodes": "['x1', \"x2\", ]"},
            {"medicalterm": "pancreas_cancer", "medcodes": "x3"},
            {
                "medicalterm": "heavy ex-smoker (pipe/cigar)",
                "medcodes": "[x4]",
                "medcodes2": "x1",
            },
            {
                "medicalterm": "ends in a slash/",
                "readcodelist": "['9zz..00']",
                "medcodes2": "x5,x6",
            },
            {"medicalterm": "odd/tablet", "prodcodes": "['p1']", "dmdcodes": "['x1']"},
        ],
        "medical_dictionary": [
            {"medcodeid": "x6", "cleansedreadcode": "9zz..00", "term": ""},
            {"medcodeid": "x7"},
            {"medcodeid": "x7", "cleansedreadcode": "z/z1.00"},
            {"medcodeid": "x7", "cleansedreadcode": "9zz..00"},
            {"medcodeid": "x8", "cleansedreadcode": ""},
            {"medcodeid": "x9", "cleansedreadcode": "ES123"},
            *(
                {"cleansedreadcode": "zz...00", "term": text}
                for text in [*EDGE_CASE_TEXTS, None]
            ),
        ],
        "cleaning_rules": [
            {**rule, "unitid": 1, "conversionbias": -4.0},
            {**rule, "unitid": 1, "conversionbias": 9.0},
            {**rule, "unitid": 2, "validmax": NAN},
            {**rule, "unitid": 3, "conversionbias": NAN},
        ],
    }


def _generate_observations() -> Iterator[tuple]:
    for patient_id, obs_date in product(
        (LEAP_CASE, HUGE_ID, UNREGISTERED_CASE), EDGE_CASE_DATES
    ):
        yield patient_id, obs_date, "x4", 1.0, None
    for (i, value), unit_id in product(enumerate(EDGE_CASE_VALUES), (1, 2, 3)):
        yield LEAP_CASE, _format_day_offset(9 * i + unit_id), "x1", value, unit_id
    for code, value in product(("x1", "x2", "x5", "x6", "x8", "x9"), (None, 5.0)):
        yield LEAP_CASE, _format_day_offset(200), code, value, None
    for i, value in enumerate([10.0] * 8 + [13.0]):
        yield LEAP_CASE, _format_day_offset(i), "x7", value, 1
    yield LEAP_CASE, "29/02/2020", "x3", None, None
    yield HUGE_ID, _format_day_offset(0), "x3", None, None
    for i in range(20_000):
        yield BUSY_CONTROL, _format_day_offset(i % 900), "x1", 10.0 + i % 7, 1


def _generate_drug_issues() -> Iterator[tuple]:
    for issue_date in EDGE_CASE_DATES:
        yield LEAP_CASE, issue_date, "p1", 28
    for duration in (None, -5, 36_501, -(2**63)):
        yield HUGE_ID, _format_day_offset(0), "x1", duration
    for i in range(3000):
        yield BUSY_CONTROL, _format_day_offset(i % 50 * 20), "p1", i % 9


def _files() -> Iterator[tuple]:
    header = "e_patid\tobsdate\tmedcodeid\tvalue\tnumunitid"
    yield from product(
        ("observation", "rules", "codelist", "registry"), (None, "", BOM)
    )
    yield "observation", header
    yield "observation", f"{BOM}{header}\r\n\r\n1\t1/2/2018\t x1\t+.5e1\t007\r\n{header}\n\t\t\t\t\n1\t\t\tNaN\t"
    yield "observation", f" value\te_patid \tvalue\n1.\t3\tjunk\n1\t{'9' * 19}\t1\n 1\t3\t1\n1\t3\n"
    yield "observation", "E_PATID\tconsid\n1\t2\n"
    yield "observation", header + "".join(
        f"\n3\t{_format_day_offset(i % 999)}\tx1\t{i}\t1" for i in range(12_000)
    )
    records = '1,"CRP",MedicalTerm,x\n\n1,""\n1, a"b,"c""\n",\n'
    yield "rules", f'{BOM}\n" UNITID ",identifier,IdentifierType,identifier\r\n{records}'
    yield "codelist", "MedicalTerm,medcodes\nzeta,x9\nZeta,x9\nCRP,\n,x1\n"


def _rows() -> dict[str, list[dict]]:
    tuples_by_table = {
        "observations": _generate_observations(),
        "drug_issues": _generate_drug_issues(),
        "source_files": (
            (f"odd {kind} {i}", kind, text) for i, (kind, text) in enumerate(_files())
        ),
    }
    records_by_table = {
        name: [
            dict(zip(schemas.column_types(schemas.INPUTS[name]), row)) for row in rows
        ]
        for name, rows in tuples_by_table.items()
    }
    return _build_patient_tables() | _build_code_tables() | records_by_table


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    edge_case_rows = _rows()
    for name in schemas.INPUTS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        numbered_rows = [
            {**row, "row_no": 10**9 + i}
            for i, row in enumerate(edge_case_rows.get(name, []))
        ]
        combined = pa.concat_tables(
            [
                pa.Table.from_pylist(numbered_rows[::-1], source_table.schema),
                source_table,
            ]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")
