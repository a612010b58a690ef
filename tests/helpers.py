"""Test helpers for comparing results and writing small tables and files."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import schemas

TABLE_SCHEMAS = {
    **schemas.BANK_TABLES,
    **schemas.FEED_TABLES,
    "inbox_files": schemas.INBOX_FILES,
    "fraud_verdicts": schemas.VERDICTS,
}


@contextmanager
def session_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffled_bytes(spark, action):
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write all staging tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def unpack_inbox(folder, target_dir):
    """Write each row of the ``inbox_files`` table in ``folder`` as a file under ``target_dir``."""
    for file in read_table(folder, "inbox_files"):
        path = Path(target_dir, file["path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(target_dir)


def run_sql(folder, sql):
    """Run a DuckDB query over the staging tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: (
                repr(mask_floats(row)),
                [v for v in row if isinstance(v, float)],
            ),
        )

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    if any("float" in row for row in actual_counts):
        for left, right in zip(sort_rows(actual), sort_rows(expected)):
            float_pairs = [(a, b) for a, b in zip(left, right) if isinstance(a, float)]
            assert all(
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) for a, b in float_pairs
            ), (left, right)


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame matches the DuckDB query result and return the row count."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)
    return len(expected)


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook_from_xml(sheet_data, shared_strings=None, properties=""):
    """Build an XLSX workbook whose first sheet is stored second in the archive, after a notes sheet."""
    relationships = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/worksheets/data.xml"),
    ]
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row><c t="inlineStr"><is><t>notes</t></is></c></row>'
        ),
        "xl/worksheets/data.xml": sheet_template.format(sheet_data),
    }
    if shared_strings:
        relationships.append(("rId3", "sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        + "</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(rows):
    """Build an XLSX workbook of text and numeric cells, omitting cells whose value is None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return workbook_from_xml(
        "".join(
            f'<row r="{n}">{"".join(render_cell(f"{chr(65 + i)}{n}", value) for i, value in enumerate(row))}</row>'
            for n, row in enumerate(rows, 1)
        )
    )
