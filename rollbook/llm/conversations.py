"""Minimum-cost repair of conversations into an optional system turn followed by pairs of user and assistant turns.

Each row is classified by the first defect that applies: *blank* if it contains only ASCII whitespace, *duplicate* if an
earlier row in the conversation has the same role and text, and *truncated* if it does not end in ``.``, ``!`` or ``?``.
Blank and duplicate rows are deleted. The rest are kept, assigned a new role or deleted, and empty turns are inserted,
using the costs in ``edit_lattice``. Roles are matched by their first letter. The *audit* string has one letter per
edit; ties on cost are broken by the lexicographically smallest audit string.

Spark detects the defects and applies the edits, while the Python search only receives one character per row. Long
conversations are split into segments. Each segment is collapsed into one step of a coarser lattice, the same search
finds the boundary states, and the segments are then repaired independently. The result matches an unsegmented search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.functions.keys import digest
from rollbook.llm import edit_lattice as lattice
from rollbook.llm.words import ASCII_WHITESPACE
from rollbook.operators.joins import lookup_join, repartition_across_tasks
from rollbook.operators.ordering import add_group_row_numbers, add_running_offsets
from rollbook.scratch import materialize_with_cleanup, materialize
from rollbook.shipping import ship_library

# Maximum number of rows, or steps of a coarser lattice, collected into a single group.
SEGMENT_ROWS = 256
DEFECT_TYPES = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEYS = ["conversation", "segment"]
_MOVES_SCHEMA = "ARRAY<STRUCT<entry: INT, exit: INT, cost: BIGINT, label: STRING>>"
_REPAIR_SCHEMA = "STRUCT<cost: BIGINT, audit: STRING, turns: ARRAY<STRUCT<edit: STRING, row: INT, role: STRING>>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired single-segment conversations (``whole``) and the repaired segments of longer ones (``cut``)."""

    whole: DataFrame
    cut: DataFrame

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with its defect counts, repair ``cost``, ``audit`` string and digest.

        ``gaps`` counts missing turn numbers between the lowest and highest turn (null on 64-bit overflow). ``illegal``
        counts invalid role transitions between adjacent rows. ``repaired_sha256`` hashes the ``role:text`` lines.
        SHA-256 cannot be computed in parallel, so a single task hashes each long conversation, segment by segment.
        """
        sum_columns = [*DEFECT_TYPES, "illegal", "cost"]
        lines = expr(
            "array_join(transform(repaired, turn -> turn.role || ':' || turn.text), '\\n')"
        )
        totals = self.cut.groupBy("conversation").agg(
            *[F.sum(name).alias(name) for name in (*sum_columns, "turn_numbers")],
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            expr(
                "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
            ),
        )
        chunks = self.cut.where("size(repaired) > 0").select(
            *_SEGMENT_KEYS, lines.cast("binary").alias("lines")
        )
        schema = chunks.select(
            "conversation", lit("").alias("repaired_sha256")
        ).schema.toNullable()
        digests = (
            chunks.repartition("conversation")
            .sortWithinPartitions(*_SEGMENT_KEYS)
            .mapInArrow(_hash_lines, schema)
        )
        long_report = totals.join(digests, "conversation", "left").fillna(
            {"repaired_sha256": hashlib.sha256().hexdigest()}
        )
        short_report = self.whole.withColumn(
            "repaired_sha256", sha2(lines, 256)
        ).select(*long_report.columns)
        gaps_sql = "try_cast(coalesce(CAST(highest AS DECIMAL(20)) - lowest + 1 - turn_numbers, 0) AS BIGINT) AS gaps"
        return short_report.union(long_report).selectExpr(
            "conversation.conv_id", gaps_sql, *sum_columns, "audit", "repaired_sha256"
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, 0-based ``turn``, ``role``, ``text``, ``edit``, ``source_turn``."""
        segments = self.whole.select(
            "conversation", "repaired", lit(0).cast("bigint").alias("start")
        )
        if not self.cut.isEmpty():
            sizes = self.cut.select(*_SEGMENT_KEYS, size("repaired").alias("size"))
            offsets, _ = add_running_offsets(sizes, _SEGMENT_KEYS, "size", "offset")
            base_offsets = offsets.groupBy("conversation").agg(
                F.min("offset").alias("origin")
            )
            starts = lookup_join(offsets, base_offsets, "conversation").selectExpr(
                *_SEGMENT_KEYS, "offset - origin AS start"
            )
            segments = segments.union(
                self.cut.join(starts, _SEGMENT_KEYS).select(*segments.columns)
            )
        return segments.select(
            "conversation", "start", posexplode("repaired")
        ).selectExpr("conversation.conv_id", "start + pos AS turn", "col.*")


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is replaced with a single space, so
    null and empty texts are both blank. Rows with a null ``conv_id`` form one conversation, and empty input produces
    empty output. A task holds one segment's texts at a time. ``segment_rows`` affects the query plan, never the result.
    """
    if segment_rows < 2:
        raise ValueError("A segment must have room for at least two rows.")
    ship_library(turns.sparkSession)
    filled_columns = [
        coalesce(col(name).cast("string"), lit(" ")).alias(name)
        for name in ("role", "text")
    ]
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        *filled_columns,
    )
    long_conversations = materialize(
        rows.groupBy("conversation").count().where(f"count > {segment_rows}")
    )
    if long_conversations.isEmpty():
        repaired = _repair_unsegmented(rows)
        return RepairResult(repaired, repaired.limit(0))
    short_rows, long_rows = (
        lookup_join(rows, long_conversations, "conversation", how, row_count="count")
        for how in ("anti", "semi")
    )
    return RepairResult(
        _repair_unsegmented(short_rows),
        materialize_with_cleanup(lambda: _repair_in_segments(long_rows, segment_rows)),
    )


def _repair_unsegmented(rows: DataFrame) -> DataFrame:
    """Repair each conversation as a single segment. Both windows and the aggregation share one shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    numbered = rows.withColumns(
        {
            "position": row_number().over(turn_window),
            "previous": lag(struct("turn", "role")).over(turn_window),
        }
    )
    first_position = F.min("position").over(
        Window.partitionBy("conversation", "role", "text")
    )
    segments = _aggregate_segments(
        numbered.withColumns(
            {"first_said": first_position, "segment": lit(0), "segments": lit(1)}
        )
    )
    return _apply_repairs(
        segments.withColumns(dict.fromkeys(["entry", "exit"], lit(lattice.START)))
    )


def _repair_in_segments(rows: DataFrame, segment_size: int) -> DataFrame:
    """Repair long conversations segment by segment.

    A range-partitioned sort, an aggregation and two joins replace the window functions of ``_repair_unsegmented``.
    """
    numbered = add_group_row_numbers(rows, ["conversation"], _SORT_COLUMNS, "position")
    hashed = materialize(numbered.withColumn("said", digest("role", "text")))
    dedup_keys = ["conversation", "said"]
    first_positions = hashed.groupBy(*dedup_keys).agg(
        F.min("position").alias("first_said"), count("*").alias("copies")
    )
    previous = hashed.selectExpr(
        "conversation", "position + 1 AS position", "struct(turn, role) AS previous"
    )
    joined = lookup_join(hashed, first_positions, dedup_keys, row_count="copies").join(
        previous, ["conversation", "position"], "left"
    )
    segment_exprs = (
        f"(position - 1) DIV {segment_size} AS segment",
        f"(group_size - 1) DIV {segment_size} + 1 AS segments",
    )
    segments = materialize(_aggregate_segments(joined.selectExpr("*", *segment_exprs)))
    steps = repartition_across_tasks(
        segments.select(*_SEGMENT_KEYS, "segments", "codes"), *_SEGMENT_KEYS
    )
    boundary_states = _find_boundary_states(
        steps.withColumn(
            "moves", _make_rowwise_udf(_collapse_rows, _MOVES_SCHEMA)("codes")
        ),
        segment_size,
    )
    return _apply_repairs(segments.join(boundary_states, _SEGMENT_KEYS))


def _aggregate_segments(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per segment with its counts, sorted ``rows`` and their lattice ``codes``."""
    last_char = right(rtrim("text", lit(ASCII_WHITESPACE.decode())), lit(1))
    defect_sql = (
        "CASE WHEN last = '' THEN 'blank' WHEN first_said < position THEN 'duplicate' "
        "WHEN last NOT IN ('.', '!', '?') THEN 'truncated' END"
    )
    initial_sql = (
        f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{lattice.OTHER_ROLE}')"
    )
    code_sql = f"IF(fault IS NULL, {initial_sql}, IF(fault = 'truncated', upper({initial_sql}), '{lattice.MUST_GO}'))"
    agg_exprs = [
        *[f"count_if(fault = '{name}') AS {name}" for name in DEFECT_TYPES],
        "count_if(left(previous.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au')) AS illegal",
        "count_if(turn IS DISTINCT FROM previous.turn) AS turn_numbers",
        "min(turn) AS lowest",
        "max(turn) AS highest",
        f"sort_array(collect_list(struct(position, {code_sql} AS code, turn, role, text))) AS rows",
    ]
    classified = rows.withColumn("last", last_char).withColumn(
        "fault", expr(defect_sql)
    )
    codes = expr(
        f"array_join(rows.code, '') || IF(segment = segments - 1, '{lattice.END}', '')"
    )
    return (
        classified.groupBy(*_SEGMENT_KEYS, "segments")
        .agg(*map(expr, agg_exprs))
        .withColumn("codes", codes)
    )


def _find_boundary_states(steps: DataFrame, block_size: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each step on its conversation's shortest path.

    Recurses on a coarser lattice when a conversation has more than ``block_size`` steps.
    """
    block_exprs = expr(f"segment DIV {block_size} AS block"), expr(
        f"(segments - 1) DIV {block_size} + 1 AS blocks"
    )
    sorted_steps = expr("sort_array(collect_list(struct(segment, moves))).moves")
    blocks = materialize(
        steps.groupBy("conversation", *block_exprs)
        .agg(sorted_steps)
        .toDF(*_SEGMENT_KEYS, "segments", "steps")
    )
    multi_block = blocks.where("segments > 1")
    blocks = repartition_across_tasks(blocks, *_SEGMENT_KEYS)
    if multi_block.isEmpty():
        with_states = blocks.withColumns(
            dict.fromkeys(["entry", "exit"], lit(lattice.START))
        )
    else:
        coarse_steps = repartition_across_tasks(multi_block, *_SEGMENT_KEYS).withColumn(
            "moves", _make_rowwise_udf(_collapse_steps, _MOVES_SCHEMA)("steps")
        )
        with_states = blocks.join(
            _find_boundary_states(coarse_steps, block_size), _SEGMENT_KEYS, "left"
        ).fillna(lattice.START, ["entry", "exit"])
    best_moves = posexplode(
        _make_rowwise_udf(_select_best_moves, _MOVES_SCHEMA)("steps", "entry", "exit")
    )
    return with_states.select(*_SEGMENT_KEYS, best_moves).selectExpr(
        "conversation",
        f"segment * {block_size} + pos AS segment",
        "col.entry",
        "col.exit",
    )


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Replace each segment's ``rows`` with the ``repaired`` turns and add the ``cost`` and ``audit`` columns."""

    def build_turn(planned_turn: Column) -> Column:
        source_row = when(
            planned_turn.edit != lattice.INSERT, get("rows", planned_turn.row)
        )
        return struct(
            when(planned_turn.edit == lattice.KEEP, source_row.role)
            .otherwise(planned_turn.role)
            .alias("role"),
            coalesce(source_row.text, lit("")).alias("text"),
            planned_turn.edit.alias("edit"),
            source_row.turn.alias("source_turn"),
        )

    planned = segments.withColumn(
        "repair",
        _make_rowwise_udf(lattice.plan_repair, _REPAIR_SCHEMA)(
            "codes", "entry", "exit"
        ),
    )
    repaired = transform("repair.turns", build_turn).alias("repaired")
    return planned.select("*", "repair.cost", "repair.audit", repaired).drop(
        "rows", "codes", "repair"
    )


def _make_rowwise_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Return an Arrow UDF that applies ``func`` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return arrow_udf(apply, return_type)


def _collapse_rows(codes: str) -> list[lattice.Move]:
    return lattice.collapse_steps(
        list(map(lattice.row_step, codes)), lattice.INSERT_MOVES
    )


def _collapse_steps(steps: list[list[dict]]) -> list[lattice.Move]:
    return lattice.collapse_steps(_deserialize_steps(steps))


def _select_best_moves(
    steps: list[list[dict]], entry: int, exit: int
) -> list[lattice.Move]:
    return [
        move
        for _, move in lattice.find_best_moves(_deserialize_steps(steps), entry, exit)
    ]


def _deserialize_steps(steps: list[list[dict]]) -> list[lattice.Step]:
    return [[lattice.Move(**move) for move in step] for step in steps]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["conversation"], batch["lines"])
    )
    for conversation, conversation_chunks in groupby(chunks, itemgetter(0)):
        hasher = hashlib.sha256()
        for index, (_, lines) in enumerate(conversation_chunks):
            hasher.update(b"\n" * (index > 0) + lines.as_py())
        yield pa.record_batch(
            {
                "conversation": pa.repeat(conversation, 1),
                "repaired_sha256": [hasher.hexdigest()],
            }
        )
