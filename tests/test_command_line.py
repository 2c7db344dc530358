"""End-to-end CLI test from raw files to cleaned shards, using a synthetic extract."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq

from cohortloom.__main__ import main
from tests.awkward import BOM
from tests.helpers import read_csv_report, collect_sorted_rows

TEXT_FILES = {
    "patients": "e_patid\te_pracid\tgender\tyob\n1\t7\t1\t1950\n2\t7\t1\t1952\n3\t7\t2\t1950\n2\t8\t1\t1952\n",
    "hospital": "gen_ethnicity\te_patid\nUnknown\t2\n",
    "region": "e_pracid\tregion\njunk\t1\n7\t4\n7\t5\n",
    "observations": "obsdate\te_patid\tmedcodeid\tvalue\tnumunitid\n01/02/2014\t1\t70413928561100017\t42\t1\n"
    "01/02/2016\t1\t21\t\t\n01/02/2014\t2\t21\t\t\n01/02/2016\t2\t31\t\t\n",
    "drug_issues": "e_patid\tissuedate\tprodcodeid\tduration\tenterdate\n1\t01/02/2014\t5\t28\t02/02/2014\n",
    "icd10_map": "active\treferencedComponentId\tmapGroup\tmapPriority\tmapTarget\n1\t900\t1\t1\tJ459\n",
    "unit": "numunitid\tDescription\n1\tmg/L\n",
    "predefined_cases": "epatid,lung,gender,cancerdate,ageatindex,ethnicity,smokingstatus,imd\n"
    "1,1,male,05mar2015,64.5,Group A,never,3\n",
    "codelists": f"{BOM} MedicalTerm ,medcodes,ReadcodeList,medcodes2\r\n\r\n"
    "CRP,\"['70413928561100017', '12']\",,\r\nasthma,,['H33..00'],\r\n",
    "medical_dictionary": "MedCodeId,CleansedReadCode,SnomedCTConceptId,Term\n21,H33..00,900,Asthma\n",
    "cleaning_rules": "IdentifierType,Identifier,UnitID,ConversionFactor,ValidMin,ValidMax\n"
    "MedicalTerm,CRP,1,0.5,0,40\n",
    "term_label": f"{BOM}code,term\r\nasthma,Asthma\r\n",
}
STATA_FILES = {
    "cancer_registry": {
        "epatid": [1.0],
        "site": ["lung"],
        "cancerdate": [datetime(2015, 3, 5)],
    },
    "demographics": {
        "epatid": [1, 2],
        "dobdate": [datetime(1950, 7, 1), datetime(1951, 7, 1)],
    },
    "ethnicity": {"medcodeid": [31], "ethnicity": pd.Categorical(["Group B"])},
}


def test_cli_builds_cleaned_shards_from_raw_files(spark, tmp_path):
    for name, text in TEXT_FILES.items():
        (tmp_path / name).with_suffix(".txt" if "\t" in text else ".csv").write_bytes(
            text.encode()
        )
    for name, columns in STATA_FILES.items():
        date_formats = {column: "td" for column in columns if column.endswith("date")}
        pd.DataFrame(columns).to_stata(
            tmp_path / f"{name}.dta", write_index=False, convert_dates=date_formats
        )
    extract_config = tmp_path / "extract.toml"
    study_config = tmp_path / "study.toml"
    extract_config.write_text(
        "".join(
            f"{name} = '{tmp_path / name}.*'\n" for name in TEXT_FILES | STATA_FILES
        )
    )
    study_config.write_text(
        f"data_dir = '{tmp_path}/tables'\noutput_dir = '{tmp_path}/out'\n[design]\ncancer_type = 'lung'\n"
    )

    main(["import", str(extract_config), f"{tmp_path}/tables"])
    main(["run", str(study_config), "--stage", "all", "4"])
    main(["job", "icd10_crosswalk", str(study_config)])
    main(["job", "trajectory_audit", str(study_config), "subject_ids=[2]"])

    study_dir = tmp_path / "out/lung_study"
    assert collect_sorted_rows(
        pq.read_table(study_dir / "cleaned_shards/v000001/held_out/shard=0")
    ) == [
        (1, datetime(1950, 1, 1), "MEDS_BIRTH", None, None),
        (1, datetime(2014, 2, 1), "LAB//CRP//70413928561100017", 21.0, None),
        (1, datetime(2015, 3, 5), "MEDICAL//lung_cancer//", None, None),
        (2, datetime(1951, 1, 1), "MEDS_BIRTH", None, None),
        (2, datetime(2014, 2, 1), "MEDICAL//asthma//H33..00", None, None),
    ]
    subjects = {
        row["subject_id"]: (row["region"], row["ethnicity"])
        for row in read_csv_report(study_dir / "subjects/v000001")
    }
    assert subjects == {"1": ("4", "Group A"), "2": ("4", "Group B")}
    assert [
        row["unitname"] for row in read_csv_report(study_dir / "rules_template/v000001")
    ] == ["mg/L"]
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "out/results/icd10_crosswalk/v000001")
    ) == [("21", "900", "J459", True)]
    assert pq.read_table(tmp_path / "out/results/trajectory_audit/v000001")[
        "subject_id"
    ].to_pylist() == [2]
