"""Detect schema drift in tables and documents, and distribution drift between loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count_if,
    greatest,
    inline,
    length,
    lit,
    transform,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from macrofolio.errors import InvalidInputError
from macrofolio.functions.numbers import replace_commas_with_dots, is_number
from macrofolio.functions.text import PLACEHOLDERS, normalize
from macrofolio.operators.frames import named_struct, union_all
from macrofolio.sources.documents import decode_documents, with_field_types
from macrofolio.sources.readers import Source, read_with_stored_schema, read_table
from macrofolio.sources.schemas import (
    LOAD_TIMESTAMP_COLUMN,
    PROJECT_DOCUMENTS,
    RAW_PROJECTS,
    RAW_TABLES,
    RawTable,
    Table,
)

log = logging.getLogger(__name__)

CONTENT_CLASSES = ("null", "placeholder", "header", "number", "text")
LABEL_COLUMNS = (
    "cntry_cd",
    "publc_sts_nm",
    "sector_nm",
    "opertyp_nm",
    "envmntl_clssfctn_cd",
)


class SchemaDriftError(InvalidInputError):
    """Raised when a raw table is missing a declared column or stores it as a different type."""


def find_drifted_columns(table: Table, stored_schema: StructType) -> dict[str, str]:
    """Map each declared column that is missing or has the wrong type to an error message."""
    stored_types = {column.name: column.dataType for column in stored_schema}
    return {
        column.name: (
            f"is {stored_types[column.name].simpleString()}, not {column.dataType.simpleString()}"
            if column.name in stored_types
            else "is missing"
        )
        for column in table.schema
        if stored_types.get(column.name) != column.dataType
    }


def classify_columns(table: RawTable, df: DataFrame) -> DataFrame:
    """Check each declared text column's stored type and count its values by content class."""
    drifted_columns = find_drifted_columns(table, df.schema)
    column_structs = [
        named_struct(
            column_name=lit(name),
            title=lit(name.upper()),
            text=(col(name) if name in df.columns else lit(None)).cast("string"),
        )
        for name in table.text_columns
    ]
    text = col("text")
    normalized = col("normalized")
    content_class = (
        when(text.isNull(), "null")
        .when(normalized.isin(*PLACEHOLDERS), "placeholder")
        .when(normalized == col("title"), "header")
        .when(is_number(replace_commas_with_dots(text)), "number")
        .otherwise("text")
    )
    classified = (
        df.select(inline(array(*column_structs)))
        .withColumn("normalized", normalize(text))
        .select(
            "column_name", content_class.alias("content"), length(text).alias("length")
        )
    )
    # Add a seed row with no content for each column, so that an empty table still lists its columns.
    seed_rows = df.sparkSession.tvf.explode(lit(table.text_columns)).toDF("column_name")
    return (
        classified.unionByName(seed_rows, allowMissingColumns=True)
        .groupBy(lit(table.name).alias("source"), "column_name")
        .agg(
            (~col("column_name").isin(list(drifted_columns))).alias("type_ok"),
            *[
                count_if(col("content") == c).alias(f"{c}_rows")
                for c in CONTENT_CLASSES
            ],
            F.max("length").alias("max_length"),
        )
    )


def profile_document_fields(documents: DataFrame) -> DataFrame:
    """Count parseable documents per top-level field and JSON type, with the time first seen."""
    valid_documents = (
        decode_documents(documents).filter(col("fields").isNotNull()).drop("fields")
    )
    expected_fields = RAW_PROJECTS.text_columns
    missing_fields = transform(
        array_except(lit(expected_fields), "field_types.field"),
        lambda name: named_struct(field=name, json_type=lit("missing")),
    )
    field_status = (
        when(~col("field").isin(expected_fields), "unexpected_field")
        .when(col("json_type").isin("string", "null", "missing"), "ok")
        .otherwise("wrong_type")
    )
    return (
        with_field_types(valid_documents)
        .select("emitted_at", inline(concat("field_types", missing_fields)))
        .groupBy("field", "json_type")
        .agg(F.count("*").alias("documents"), F.min("emitted_at").alias("first_seen"))
        .withColumn("verdict", field_status)
    )


def weekly_label_drift(raw_df: DataFrame) -> DataFrame:
    """Compare each label column's distribution per load week with its overall distribution.

    Window partitions hold one row per week, regardless of how many rows share a label.
    """
    week, count = col("load_week"), col("count")
    label_counts = (
        raw_df.withColumn(
            "load_week", trunc(col(LOAD_TIMESTAMP_COLUMN).cast("date"), "week")
        )
        .unpivot("load_week", list(LABEL_COLUMNS), "column_name", "label")
        .groupBy("column_name", "label", week)
        .count()
    )
    weekly_totals = (
        label_counts.groupBy("column_name", week)
        .agg(F.sum(count).alias("row_count"))
        .withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
    )
    label_window = Window.partitionBy("column_name", "label")
    label_stats = {
        "label_rows": F.sum(count).over(label_window),
        "first_week": F.min(week).over(label_window),
    }
    share_diff = count / col("row_count") - col("label_rows") / col("table_rows")
    return (
        label_counts.withColumns(label_stats)
        .join(weekly_totals, ["column_name", "load_week"])
        .groupBy("column_name", week, "row_count")
        .agg(
            count_if(week == col("first_week")).alias("new_labels"),
            F.sum(greatest(share_diff, lit(0.0))).alias("drift"),
        )
    )


def audit_column_types(
    spark: SparkSession, source: Source, enforce: bool = False
) -> DataFrame:
    """Validate the raw columns against their declared types and classify their values.

    Each value gets the first matching class: null, placeholder, header, number or other text.
    With ``enforce``, which the CLI sets, a missing column or type mismatch (including in the
    load timestamp) raises :class:`SchemaDriftError`.
    """
    raw_dfs = {
        table: read_with_stored_schema(spark, source, table) for table in RAW_TABLES
    }
    errors = [
        f"{table.name}.{name} {error}"
        for table, df in raw_dfs.items()
        for name, error in find_drifted_columns(table, df.schema).items()
    ]
    report = union_all(classify_columns(table, df) for table, df in raw_dfs.items())
    if errors and enforce:
        raise SchemaDriftError("; ".join(errors), report)
    for error in errors:
        log.error("%s", error)
    return report


def audit_document_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fields of the project documents with the schema that the import expects.

    Returns one row per top-level field and JSON type, with ``missing`` as the type of an absent
    field. ``verdict`` flags unexpected fields and expected ones that are not strings, and
    ``first_seen`` shows when the change began.
    """
    documents = read_table(spark, source, PROJECT_DOCUMENTS)
    return profile_document_fields(documents.dropDuplicates(["record_id"]))


def audit_label_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect project syncs with an unusual distribution of countries, statuses, sectors or types.

    A sync that drops a country or renames a status passes every not-null and uniqueness check.
    Returns one row per column and week. ``drift`` is the total variation distance: the share of
    the week's rows that would need a different label to match the overall distribution.
    ``new_labels`` counts the labels first seen that week.
    """
    return weekly_label_drift(read_table(spark, source, RAW_PROJECTS))
