"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import hashlib
import io
import statistics
import struct
from collections import Counter, defaultdict

from tests.awkward import BOM


def find_candidate_pairs(subjects: list[tuple], yob_window: int = 3) -> list[tuple]:
    """Return `(hash, case_id, control_id, yob_gap)` tuples from `(subject_id, is_case, e_pracid, gender, yob)` rows."""
    eligible = [subject for subject in subjects if None not in subject]
    return [
        (
            hashlib.md5(f"42:{case[0]}:{control[0]}".encode()).hexdigest(),
            case[0],
            control[0],
            control[4] - case[4],
        )
        for case in eligible
        if case[1]
        for control in eligible
        if not control[1]
        and case[2:4] == control[2:4]
        and abs(control[4] - case[4]) <= yob_window
    ]


def draw(
    subjects: list[tuple], per_case: int = 5, yob_window: int = 3, reuse: bool = True
) -> list[tuple]:
    pairs = sorted(
        find_candidate_pairs(subjects, yob_window),
        key=lambda pair: (0 if reuse else abs(pair[3]), pair[0]),
    )
    matches = []
    match_counts = Counter()
    used_controls = set()
    for _, case_id, control_id, yob_gap in pairs:
        if match_counts[case_id] < per_case and (
            reuse or control_id not in used_controls
        ):
            match_counts[case_id] += 1
            used_controls.add(control_id)
            matches.append((case_id, control_id, match_counts[case_id], yob_gap))
    return sorted(matches)


def find_component_roots(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier.extend(neighbours[node])
    return roots


def trim_outliers(values: list[float]) -> tuple:
    remaining, iterations = values, 0
    while remaining:
        median = statistics.median(remaining)
        max_deviation = (
            3 * statistics.stdev(remaining) * (1 + 1e-13) if len(remaining) > 1 else -1
        )
        inliers = [
            value
            for value in remaining
            if value >= 0 and abs(value - median) <= max_deviation
        ]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    return (
        len(values),
        len(remaining),
        iterations,
        min(remaining, default=None),
        max(remaining, default=None),
    )


def parse_csv_records(text: str | None) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix(BOM), newline="")
        )
        if record
    ]


def parse_csv_files(files: list[tuple[str, str]], columns: list[str]) -> list[tuple]:
    """Return `file_name`, `record_no` and the raw values of `columns`, ordered by file name and record number."""
    rows = []
    for file_name, text in sorted(files):
        header, *records = parse_csv_records(text) or [[]]
        names = [column.strip(" ").lower() for column in header]
        for record_no, record in enumerate(records, 1):
            if len(record) == len(names):
                rows.append(
                    (
                        file_name,
                        record_no,
                        *(
                            record[names.index(c)] or None if c in names else None
                            for c in columns
                        ),
                    )
                )
    return rows


def parse_stata_records(content: bytes | None) -> list[dict]:
    """Parse the raw bytes of a little-endian Stata file in format 114. Return no records if it is truncated."""
    # Map each Stata numeric type to its struct format character and largest non-missing value.
    numeric_types = {
        251: ("b", 100),
        252: ("h", 32740),
        253: ("i", 2147483620),
        254: ("f", 1.7e38),
        255: ("d", 8.9e307),
    }
    try:
        num_cols, num_rows = struct.unpack_from("<hi", content or b"", 4)
        dtypes = content[109 : 109 + num_cols]
        names = [
            name.split(b"\0")[0].decode()
            for name in struct.unpack_from("33s" * num_cols, content, 109 + num_cols)
        ]
        row_struct = struct.Struct(
            "<"
            + "".join(
                numeric_types[dtype][0] if dtype in numeric_types else f"{dtype}s"
                for dtype in dtypes
            )
        )
        data_offset = 109 + num_cols * (1 + 33 + 2 + 49 + 33 + 81) + 2 + 5
        rows = [
            row_struct.unpack_from(content, data_offset + i * row_struct.size)
            for i in range(num_rows)
        ]
    except struct.error:
        return []

    def decode(dtype, value):
        if dtype in numeric_types:
            return value if value <= numeric_types[dtype][1] else None
        return value.rstrip(b"\0").decode() or None

    return [dict(zip(names, map(decode, dtypes, row))) for row in rows]
