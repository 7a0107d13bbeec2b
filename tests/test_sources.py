"""Tests for readers and feed decoders. Malformed documents and lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from types import SimpleNamespace

import pytest

from macrofolio import settings
from macrofolio.models.countries import dim_countries
from macrofolio.operators.frames import create_literal_df
from macrofolio.quality.drift import SchemaDriftError, audit_column_types
from macrofolio.sources import files, readers, scratch
from macrofolio.sources.documents import (
    decode_documents,
    landed_projects,
    unreadable_documents,
)
from macrofolio.sources.lines import landed_indicator, unreadable_lines
from macrofolio.sources.members import DEFAULT_MEMBERS
from macrofolio.sources.schemas import INDICATOR_LINES, PROJECT_DOCUMENTS, RAW_CPI
from tests.messy import EDGE_CASE_BODIES
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_rows_equal,
    configured,
    make_observation,
)

READINGS = [
    make_observation("007", 2020, "1,50", name='Say "hi",\nthere'),
    make_observation(" xaa ", None, "NA"),
]


def documents(spark, bodies):
    rows = [
        (record_id, body, DEFAULT_LOADED_AT) for record_id, body in enumerate(bodies)
    ]
    return decode_documents(create_literal_df(spark, rows, PROJECT_DOCUMENTS.schema))


def make_indicator_lines(spark, lines, dataset="cpi"):
    rows = [
        (record_id, dataset, line, DEFAULT_LOADED_AT)
        for record_id, line in enumerate(lines)
    ]
    return create_literal_df(spark, rows, INDICATOR_LINES.schema)


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(0)
    tokens = ['"', "\\", ",", ":1.50,", "\n", " ", "}", "ñ", "😀", "$1"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(count)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path, file_format):
    df = create_literal_df(spark, READINGS, RAW_CPI.schema)
    reordered_df = df.selectExpr("'other' AS extra", *reversed(df.columns))
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    path = str(tmp_path / f"raw_cpi.{file_format}")
    reordered_df.write.save(
        path, file_format, header=True, escape='"', **whitespace_options
    )
    assert_rows_equal(readers.read_table(spark, str(tmp_path), RAW_CPI), READINGS)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_table_missing_declared_column_is_rejected(spark, tmp_path, file_format):
    df = create_literal_df(spark, READINGS, RAW_CPI.schema).withColumnRenamed(
        "value", "valor"
    )
    df.write.save(str(tmp_path / f"raw_cpi.{file_format}"), file_format, header=True)
    with pytest.raises(readers.MissingColumnError, match="no column value"):
        readers.read_table(spark, str(tmp_path), RAW_CPI)


def write_syncs(tmp_path, file_format, sync_dfs) -> str:
    """Write each DataFrame as one ``raw_cpi`` file, numbered in order, and return the table path."""
    table_dir = tmp_path / f"raw_cpi.{file_format}"
    table_dir.mkdir()
    for i, df in enumerate(sync_dfs):
        sync_dir = tmp_path / f"sync-{i}"
        df.coalesce(1).write.save(str(sync_dir), file_format)
        (part_file,) = sync_dir.glob("part-*")
        (table_dir / f"week {i}+%.{file_format}").write_bytes(part_file.read_bytes())
    return str(table_dir)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("damage", ["renamed", "empty", "retyped"])
def test_column_missing_from_only_middle_file_is_detected(
    spark, tmp_path, file_format, damage
):
    df = create_literal_df(spark, READINGS, RAW_CPI.schema)
    invalid_dfs = {
        "renamed": df.withColumnRenamed("value", "valor"),
        "empty": df.drop("value").limit(0),
        "retyped": df.drop("value").withColumn("period", df.period.cast("int")),
    }
    write_syncs(tmp_path, file_format, [df, invalid_dfs[damage], df])
    for read in (readers.read_table, readers.read_export):
        with pytest.raises(readers.MissingColumnError, match="no column value"):
            read(spark, str(tmp_path), RAW_CPI)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_file_with_all_null_column_passes_footer_schema_check(
    spark, tmp_path, file_format
):
    df = create_literal_df(spark, READINGS, RAW_CPI.schema).fillna("2020-12-31", "date")
    null_values_df = df.replace(["1,50", "NA"], None, "value")
    table_path = write_syncs(tmp_path, file_format, [df, null_values_df, df])
    assert_rows_equal(
        readers.read_table(spark, str(tmp_path), RAW_CPI),
        df.union(null_values_df).union(df),
    )
    (file_path,) = files.find_files_possibly_missing_columns(
        spark, table_path, file_format, RAW_CPI.schema
    )
    assert file_path.endswith(f"/week 1+%.{file_format}")


def test_json_number_in_string_column_is_schema_drift(spark, source_of, tmp_path):
    record = dict(
        zip(
            RAW_CPI.schema.names,
            ["Lugar", "XAA", 2020, "", 1.5, DEFAULT_LOADED_AT.isoformat()],
        )
    )
    (tmp_path / "raw_cpi.json").write_text(json.dumps(record))
    source = [str(tmp_path), source_of()]
    report_df = audit_column_types(spark, source).filter("NOT type_ok")
    assert_rows_equal(report_df.select("column_name"), [("period",), ("value",)])
    with pytest.raises(SchemaDriftError, match="value is double"):
        audit_column_types(spark, source, enforce=True)


def test_csv_without_multiline_values_is_split_into_partitions(spark, tmp_path):
    text = (
        ",".join(RAW_CPI.schema.names)
        + "\nLugar,XAA,2020,,1,2025-03-01T00:00:00" * 1000
    )
    (tmp_path / "raw_cpi.csv").write_text(text)
    conf = {
        settings.CSV_LINE_BREAKS: "false",
        "spark.sql.files.maxPartitionBytes": 10_000,
    }
    with configured(spark, conf):
        df = readers.read_table(spark, str(tmp_path), RAW_CPI)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_rows_equal(df, [make_observation("XAA", 2020, 1)] * 1000)


def test_reads_table_from_catalog(spark):
    spark.sql("CREATE DATABASE landing")
    create_literal_df(spark, READINGS, RAW_CPI.schema).write.saveAsTable(
        "landing.raw_cpi"
    )
    assert_rows_equal(readers.read_table(spark, "catalog:landing", RAW_CPI), READINGS)


def test_location_can_be_overridden_per_table(spark, source_of, tmp_path):
    df = create_literal_df(spark, READINGS, RAW_CPI.schema)
    df.write.orc(f"{tmp_path}/day=1/prices.orc")
    df.createOrReplaceTempView("prices")
    for location in (f"{tmp_path}/day=1/prices.orc", "catalog:prices"):
        source = [f"raw_cpi={location}", source_of()]
        assert_rows_equal(readers.read_table(spark, source, RAW_CPI), READINGS)
        assert readers.read_table(spark, source, INDICATOR_LINES).isEmpty()


def test_reads_from_first_location_containing_table(spark, source_of, tmp_path):
    locations = [str(tmp_path), source_of(raw_cpi=READINGS), source_of()]
    assert_rows_equal(readers.read_table(spark, locations, RAW_CPI), READINGS)
    with pytest.raises(readers.MissingTableError, match="raw_cpi"):
        readers.read_table(spark, str(tmp_path), RAW_CPI)


def test_missing_country_mapping_falls_back_to_default_members(spark, tmp_path):
    countries_df = dim_countries(spark, str(tmp_path)).drop("country_key")
    assert_rows_equal(countries_df, [(code, name) for _, code, name in DEFAULT_MEMBERS])


def test_arbitrary_strings_round_trip_through_json_documents(spark):
    texts = [*generate_edge_case_strings(200), "x" * 200_000, '"' * 20_000]
    bodies = [json.dumps({"n": 1.5, "oper_nm": text}) for text in texts]
    landed_df = landed_projects(documents(spark, bodies))
    assert_rows_equal(landed_df.select("record_id", "oper_nm"), enumerate(texts))


def test_landed_fields_preserve_source_representation(spark):
    cases = {
        '{"sts_cd": 1.50}': "1.50",
        '{"sts_cd": 12345678.9}': "12345678.9",
        '{"sts_cd": -0}': "-0",
        '{"sts_cd": [1e3, {"a": true}]}': '[1e3,{"a":true}]',
        '{"sts_cd": " NULL "}': " NULL ",
        '{"sts_cd": ""}': "",
        '{"sts_cd": "a", "sts_cd": "b"}': "b",
        '{"sts_cd": "a", "sts_cd": null}': None,
        '{"STS_CD": "a", "inner": {"sts_cd": "b"}}': None,
        " {} ": None,
    }
    landed_df = landed_projects(documents(spark, cases))
    assert_rows_equal(
        landed_df.select("record_id", "sts_cd"), enumerate(cases.values())
    )


def test_document_is_rejected_unless_single_valid_json_object(spark):
    bodies = [
        *EDGE_CASE_BODIES,
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": 1,}',
        "{1.5: 2.5}",
        '{"a": "\n"}',
    ]
    decoded_df = documents(spark, bodies)
    assert_rows_equal(
        unreadable_documents(decoded_df).drop("emitted_at"), enumerate(bodies)
    )
    assert landed_projects(decoded_df).isEmpty()


def test_arbitrary_fields_round_trip_through_csv_lines(spark):
    def encode_csv_line(fields: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        *zip(*[iter(generate_edge_case_strings(500))] * 5),
        ('"' * 20_000, None, None, "x" * 99_999, "1"),
    ]
    landed_df = landed_indicator(
        make_indicator_lines(spark, map(encode_csv_line, records)), "cpi"
    )
    assert_rows_equal(
        landed_df, [(i, *fields, DEFAULT_LOADED_AT) for i, fields in enumerate(records)]
    )


def test_malformed_lines_and_unknown_datasets_are_rejected(spark):
    malformed_lines = [
        None,
        "",
        "a,b,c,d",
        "a,b,c,d,e,f",
        'a"b,,,,',
        '"a"b,,,,',
        '"a,,,,',
        ' "a",,,,',
    ]
    feed_df = make_indicator_lines(spark, malformed_lines).union(
        make_indicator_lines(spark, ["a,b,c,d,e"], "CPI")
    )
    assert_rows_equal(unreadable_lines(feed_df), feed_df)
    assert landed_indicator(feed_df, "cpi").isEmpty()


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake cluster SparkSession that records ``setCheckpointDir`` calls in ``chosen``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, chosen=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({scratch.CHECKPOINT_DIR: "hdfs:///shared"})
    assert scratch.new_scratch_path(session).startswith("hdfs:///shared/")
    assert session.chosen == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(make_fake_cluster_session({}))
