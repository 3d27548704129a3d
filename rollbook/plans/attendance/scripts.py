"""Generate and parse SQL scripts that back out an import from a database it was published to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    count,
    element_at,
    expr,
    format_string,
    lit,
    regexp_extract,
    sort_array,
    split,
    substring_index,
    translate,
)

from rollbook.operators.frames import nested_literal, union_all
from rollbook.operators.joins import lookup_join, materialize_if_large
from rollbook.plans.attendance.ledger import MANIFEST, MANIFEST_COLUMNS, RUNS
from rollbook.plans.exports import ExportKind
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.sources.listing import FileListing, find_files
from rollbook.sources.text_files import write_named_files
from rollbook.sources.text_lines import read_lines

IDS_PER_STATEMENT = 1_000
# A line's sort position (``place``) has its step in the high bits and its id bucket in the low bits.
# Statements are long, so each one spans many positions.
_STEP_SHIFT, _PLACES_PER_STATEMENT = 60, 50
_DELETE_STATEMENT_PATTERN = r"\ADELETE FROM (\w+) WHERE (\w+) IN \(([0-9,]+)\);\z"
_COUNT_LABELS = {
    "attendance_type_links": "Type links",
    "attendance": "Attendance rows",
    "event_instances": "Event instances",
}
COUNT_COLUMNS = {
    "event_instances": "instance_count",
    "attendance": "attendance_count",
    "attendance_type_links": "link_count",
}


def with_delete_step(df: DataFrame) -> DataFrame:
    """Add a ``step`` column with the position of each row's ``table_name`` in the backout delete order."""
    return df.withColumn(
        "step", array_position(lit(list(MANIFEST_COLUMNS)), col("table_name"))
    )


def with_script_names(runs: DataFrame) -> DataFrame:
    """Add a ``file`` column with the file name of each run's script."""
    return runs.withColumn("file", expr("'backout_' || import_id || '.sql'"))


def write_backout_scripts(
    runs: DataFrame, manifest: DataFrame, output_dir: str
) -> None:
    """Write one ``backout_<import_id>.sql`` per run to a new directory. Scripts can be arbitrarily long."""
    write_named_files(
        render_script_lines(with_script_names(runs), manifest), output_dir
    )


def render_script_lines(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Render the lines of each run's script ``file`` from its manifest entries. The output is deterministic."""
    key_column = element_at(
        nested_literal(MANIFEST_COLUMNS, "MAP<STRING, STRING>"), col("table_name")
    )
    statement = format_string(
        "DELETE FROM %s WHERE %s IN (%s);\n", "table_name", key_column, "ids"
    )
    offset_expr = f"(row_id DIV {IDS_PER_STATEMENT}) * {_PLACES_PER_STATEMENT}"
    position = expr(f"shiftleft(step, {_STEP_SHIFT}) + {offset_expr} AS place")
    statements = materialize_if_large(
        with_delete_step(manifest)
        .groupBy("import_id", "table_name", position)
        .agg(
            array_join(sort_array(collect_set("row_id")), ",").alias("ids"),
            count("*").alias("entries"),
        )
        .select("import_id", "table_name", "entries", "place", statement.alias("text"))
    )
    counts = [
        expr(f"sum(IF(table_name = '{table}', entries, 0))") for table in _COUNT_LABELS
    ]
    footers = (
        union_all([statements, runs.select("import_id")])
        .groupBy("import_id")
        .agg(
            format_string(
                "".join(f"-- {label}: %d\n" for label in _COUNT_LABELS.values()),
                *counts,
            ).alias("text")
        )
        .withColumn("place", lit(len(MANIFEST_COLUMNS) + 1 << _STEP_SHIFT))
    )
    header = format_string(
        "-- Undoes import %d of the attendance file %s\n-- Imported at: %s UTC\n-- Target: %s\n",
        "import_id",
        _to_single_line("source_name"),
        expr(
            "CAST(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(imported_at)) AS STRING)"
        ),
        _to_single_line("target"),
    )
    files = runs.select("import_id", "file", header.alias("head"))
    return lookup_join(
        union_all([statements.drop("table_name", "entries"), footers]),
        files,
        "import_id",
        "inner",
    )


def _render_expected_scripts(tables: Tables, owed: DataFrame) -> DataFrame:
    runs = materialize(tables[RUNS].join(owed.select("import_id", "file"), "import_id"))
    return render_script_lines(
        runs,
        materialize(
            lookup_join(
                tables[MANIFEST], runs, "import_id", "semi", row_count="id_count"
            )
        ),
    )


BACKOUT_SCRIPTS = ExportKind("backout_scripts", "post_rows", _render_expected_scripts)


def read_backout_scripts(spark: SparkSession, scripts_dir: str) -> DataFrame:
    """Return the count and range of ids that the scripts under a directory would delete, per run and step."""
    return parse_script_deletions(find_files(spark, scripts_dir))


def parse_script_deletions(listing: FileListing) -> DataFrame:
    """Like ``read_backout_scripts``, but read the scripts from an existing file listing."""
    files = listing.files.withColumn("name", substring_index("name", "/", -1))
    scripts = files.where("startswith(name, 'backout_') AND endswith(name, '.sql')")
    ids = split(regexp_extract("line", _DELETE_STATEMENT_PATTERN, 3), ",").cast(
        "array<bigint>"
    )
    statements = (
        read_lines(listing._replace(files=scripts))
        .where("startswith(line, 'DELETE')")
        .select(
            regexp_extract("name", r"\Abackout_([0-9]+)", 1)
            .cast("bigint")
            .alias("import_id"),
            regexp_extract("line", _DELETE_STATEMENT_PATTERN, 1).alias("table_name"),
            regexp_extract("line", _DELETE_STATEMENT_PATTERN, 2).alias("key_column"),
            ids.alias("ids"),
        )
    )
    return (
        with_delete_step(statements)
        .groupBy("import_id", "step", "table_name", "key_column")
        .agg(
            expr("sum(size(ids)) AS id_count"),
            expr("min(array_min(ids)) AS min_id"),
            expr("max(array_max(ids)) AS max_id"),
        )
    )


def with_script_id_counts(runs: DataFrame, scripts_dir: str) -> DataFrame:
    """Add per-table counts of the ids listed in each run's script under ``scripts_dir``."""
    deletions_by_run = read_backout_scripts(runs.sparkSession, scripts_dir).groupBy(
        "import_id"
    )
    counts = (
        deletions_by_run.pivot("table_name", list(COUNT_COLUMNS))
        .sum("id_count")
        .withColumnsRenamed(COUNT_COLUMNS)
    )
    return runs.join(counts, "import_id", "left").fillna(
        0, list(COUNT_COLUMNS.values())
    )


def _to_single_line(column_name: str) -> Column:
    """Replace line breaks with spaces, so a file name cannot escape its comment and be executed as SQL."""
    return translate(column_name, "\r\n", "  ")
