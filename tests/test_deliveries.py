"""Tests for CSV delivery ingestion against a reference built on Python's csv module."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staycast.domain import KEY, SURVEY_QUESTIONS
from staycast.functions.csv_text import csv_fields, parse_csv_records
from staycast.plans import deliveries
from staycast.sources.schemas import BIGINT, DATASET, HR_RECORDS, INT, TABLES, TEXT
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal, run_sql

RECEIVED = datetime(2025, 1, 1)
SURVEY = "employee_number,engagement\n1,4\n9,5\n"
# Synthetic files covering malformed input and edge cases.
EDGE_CASE_FILES = [
    (None, SURVEY),
    ("employee_number", "employee_number\r\n"),
    ("\n\nemployee_number,age\r\n\r\n1,3.9\r\n2,old,surplus\n\n", SURVEY),
    (
        '"job_role","employee_number"\n"a, ""b""\r\nc\\", 01 \n"""",2\n" ",3\n",",4',
        SURVEY,
    ),
    ('employee_number,attrition\n1, Yes\n01,""\n\n,No\nx\n""\n \n', SURVEY),
    ("employee_number,age,attrition\n1\n2,2,No\n3,3,No\n4,4,Yes", SURVEY),
    ("employee_number\n1", "EMPLOYEE_NUMBER,Engagement,satisfaction\n1,2,-3.5"),
    (
        'employee_number,Age,"a.b ""c""",note\n1, 1 ,x,n\n2,2,  ,n\n3,3,\ty,n\n4,4,z',
        "note,employee_number,survey_engagement\nfirst,1,5\nstray,9,4",
    ),
    ("employee_number\n1", "employee_number,new_question"),
    (
        "badge,a,b,c\n2147483647,2147483648,9223372036854775808,1.\n-2147483648,+1, 2 ,1",
        "x\n1",
    ),
]


def parse(text):
    header, *records = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    return header, [
        {name: cell for name, cell in zip(header, row) if cell} for row in records
    ]


def as_text(cell):
    return cell and cell.strip(" ")


def as_key(cell):
    return int(cell) if re.fullmatch("[0-9]{1,18}", as_text(cell) or "") else None


def as_int(cell):
    match = re.fullmatch(r"([+-]?[0-9]{1,9})(\.[0-9]+)?", as_text(cell) or "")
    return match and int(match[1])


def hr_records(text):
    parsers = {BIGINT: as_key, INT: as_int, TEXT: as_text}
    fields = HR_RECORDS.fields[2:]
    return [
        {f.name: parsers[f.dataType](r.get(f.name)) for f in fields}
        for r in parse(text)[1]
    ]


def parse_survey_records(text):
    header, records = parse(text)
    key = next((name for name in header if name.lower() == KEY), None)
    return [
        {
            KEY: as_key(r.get(key)),
            **{f"survey_{q}": as_int(r.get(q)) for q in SURVEY_QUESTIONS},
        }
        for r in records
    ]


def expected_gate_result(*texts):
    files = [parse(text) for text in texts if text is not None]
    if len(files) < 2 or any(KEY not in header for header, _ in files):
        return "ERROR", 2, *[None] * 6
    null_keys = duplicate_keys = sparse_columns = 0
    for header, records in files:
        keys = Counter(as_key(record.get(KEY)) for record in records)
        null_keys += keys[None]
        duplicate_keys += sum(count > 1 for count in keys.values())
        missing = [
            sum(not as_text(record.get(name)) for record in records) for name in header
        ]
        sparse_columns += sum(4 * count > len(records) for count in missing)
    (header, hr), (_, survey) = files
    labels_valid = all(record.get("attrition") in (None, "Yes", "No") for record in hr)
    status = (
        ("FAIL", 1) if null_keys or duplicate_keys or sparse_columns else ("PASS", 0)
    )
    counts = len(hr), len(survey), null_keys, duplicate_keys, sparse_columns
    return *status, *counts, labels_valid if "attrition" in header else None


def infer_data_type(cells):
    if not cells or not all(
        re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", c) for c in cells
    ):
        return "string"
    for name, bits in (("int", 31), ("bigint", 63)):
        if all("." not in cell and -(2**bits) <= int(cell) < 2**bits for cell in cells):
            return name
    return "double"


def expected_dataset_row(record, answers):
    def derive_feature(formula, *columns):
        values = [record[name] for name in columns]
        return None if None in values else formula(*values)

    tenure_columns = "years_at_company", "total_working_years"
    features = {
        "attrition_label": derive_feature(lambda text: int(text == "Yes"), "attrition"),
        "overtime_flag": derive_feature(lambda text: int(text == "Yes"), "over_time"),
        "income_yearly": derive_feature(lambda income: income * 12.0, "monthly_income"),
        "tenure_ratio": derive_feature(
            lambda tenure, total: tenure / (total + 1e-9), *tenure_columns
        ),
    }
    return [(features | answers | record).get(name) for name in DATASET.names]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, medium_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return medium_dir
    folder = tmp_path_factory.mktemp("deliveries")
    columns = TABLES["file_deliveries"].names
    rows = [
        dict(zip(columns, (i, RECEIVED, *pair)))
        for i, pair in enumerate(EDGE_CASE_FILES)
    ]
    write_table(folder, "file_deliveries", rows)
    return str(folder)


@pytest.fixture(scope="module")
def files(data_dir):
    return run_sql(
        data_dir, "SELECT delivery_id, hr_csv, survey_csv FROM file_deliveries"
    )[1]


def test_read_hr_files(spark, data_dir, files):
    expected = [
        (i, *r.values()) for i, text, _ in files if text for r in hr_records(text)
    ]
    assert_rows_equal(deliveries.read_hr_files(spark, data_dir), expected)


def test_read_survey_files(spark, data_dir, files):
    expected = [
        (i, *r.values())
        for i, _, text in files
        if text
        for r in parse_survey_records(text)
    ]
    assert_rows_equal(deliveries.read_survey_files(spark, data_dir), expected)


def test_quality_gate_matches_reference(spark, data_dir, files):
    expected = [(i, *expected_gate_result(hr, survey)) for i, hr, survey in files]
    assert_rows_equal(deliveries.delivery_quality_gate(spark, data_dir), expected)


def expected_findings(text, has_labels):
    if text is None:
        return [("no_file", None, None)]
    header, records = parse(text)
    if KEY not in header:
        return [("no_key_column", None, None)]
    keys = Counter(as_key(record.get(KEY)) for record in records)
    findings = [
        ("duplicate_key", k if k is None else str(k), n)
        for k, n in keys.items()
        if n > 1
    ]
    findings += [("null_key", None, keys[None])] * (None in keys)
    missing = {
        name: sum(not as_text(record.get(name)) for record in records)
        for name in header
    }
    findings += [
        ("sparse_column", name, n)
        for name, n in missing.items()
        if 4 * n > len(records)
    ]
    if has_labels:
        labels = Counter(record.get("attrition") for record in records)
        findings += [
            ("odd_label", v, labels[v]) for v in labels.keys() - {None, "Yes", "No"}
        ]
        findings += [("no_label_column", None, None)] * ("attrition" not in header)
    return findings


def test_findings_are_consistent_with_gate_results(spark, data_dir, files):
    expected = [
        (delivery, name, *finding, "label" not in finding[0])
        for delivery, *texts in files
        for name, text in zip(("hr_csv", "survey_csv"), texts)
        for finding in expected_findings(text, name == "hr_csv")
    ]
    assert_rows_equal(deliveries.delivery_gate_findings(spark, data_dir), expected)
    rejected = {
        delivery
        for delivery, *texts in files
        if expected_gate_result(*texts)[0] != "PASS"
    }
    assert {row[0] for row in expected if row[-1]} == rejected


def test_extra_columns_with_arbitrary_names_are_preserved(spark, data_dir, files):
    declared = {"hr_csv": HR_RECORDS.names[2:], "survey_csv": [KEY, *SURVEY_QUESTIONS]}
    expected = []
    for delivery, *texts in (
        row for row in files if expected_gate_result(*row[1:])[0] == "PASS"
    ):
        for name, (header, records) in zip(declared, map(parse, texts)):
            records_by_key = {as_key(record[KEY]): record for record in records}
            expected += [
                (
                    delivery,
                    key,
                    name,
                    column,
                    as_text(records_by_key.get(key, {}).get(column)),
                )
                for key in (record[KEY] for record in hr_records(texts[0]))
                for column in set(header) - set(declared[name])
            ]
    assert expected
    assert_rows_equal(deliveries.load_extra_columns(spark, data_dir), expected)


def test_infer_file_schemas(spark, data_dir, files):
    expected = []
    for delivery, *texts in files:
        for input_name, text in zip(("hr_csv", "survey_csv"), texts):
            header, records = parse(text) if text else ([], [])
            for index, name in enumerate(header):
                cells = [record[name] for record in records if name in record]
                data_type = infer_data_type(cells)
                role = "categorical" if data_type == "string" else "numeric"
                expected.append(
                    (delivery, input_name, index, name, len(cells), data_type, role)
                )
    assert_rows_equal(deliveries.infer_file_schemas(spark, data_dir), expected)


def test_only_passing_deliveries_are_loaded(spark, data_dir, files, tmp_path):
    accepted, quarantined = [], []
    for delivery, hr, survey in files:
        status, *_ = expected_gate_result(hr, survey)
        if status != "PASS":
            quarantined.append((delivery, hr, survey, status))
            continue
        answers = {record[KEY]: record for record in parse_survey_records(survey)}
        accepted += [
            (delivery, *expected_dataset_row(r, answers.get(r[KEY], {})))
            for r in hr_records(hr)
        ]

    assert accepted and quarantined
    assert_rows_equal(
        deliveries.gated_delivery_etl(spark, data_dir, str(tmp_path)), accepted
    )
    store = deliveries.DeliveryStore(spark, str(tmp_path / "deliveries"))
    assert_rows_equal(store.quarantined().drop("received_at"), quarantined)


def test_reloading_delivery_overwrites_its_rows(spark, table, tmp_path):
    def load(**keys_by_delivery):
        rows = [
            (int(name[1:]), RECEIVED, "\n".join([KEY, *keys]), SURVEY)
            for name, keys in keys_by_delivery.items()
        ]
        store.load(table(TABLES["file_deliveries"], rows))

    store = deliveries.DeliveryStore(spark, str(tmp_path))
    load(d1="12", d2="12", d3="11", d4="1", d5="1")
    load(d1="23", d3="1", d4="11", d5="")
    expected = [(1, 2), (1, 3), (2, 1), (2, 2), (3, 1)]
    assert_rows_equal(store.accepted().select("delivery_id", KEY), expected)
    assert_rows_equal(
        store.quarantined().select("delivery_id", "status"), [(4, "FAIL")]
    )


def split_files(table, texts):
    df = table("i int, text string", enumerate(texts))
    return df.select("i", F.transform(parse_csv_records(F.col("text")), csv_fields))


cells = st.text(alphabet='a,"\r\n\\ 😀', max_size=6)
csv_tables = st.lists(st.lists(cells, min_size=1, max_size=4), max_size=4)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(csv_tables, min_size=30, max_size=30))
def test_csv_writer_output_round_trips(table, tables):
    texts = []
    for records in tables:
        buffer = io.StringIO(newline="")
        csv.writer(buffer).writerows(records)
        texts.append(buffer.getvalue())
    assert_rows_equal(split_files(table, texts), list(enumerate(tables)))


def test_long_field_is_not_truncated(table):
    field = 'a "quote",\n' * 100_000
    text = 'x,"{}"\n'.format(field.replace('"', '""'))
    assert split_files(table, [text]).first()[1] == [["x", field]]
