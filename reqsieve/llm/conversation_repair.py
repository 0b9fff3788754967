"""Repair the structure of conversations with the cheapest edits that make their roles alternate.

Turns are shuffled once, into segments, and each is reduced to a one-letter symbol. Only the symbols go to the
parser, and the edits that come back are applied to the texts by built-in functions.

Segments don't change the repair. The segments of a longer conversation are parsed by separate tasks, their cells
are combined level by level into that of the whole, and the best parse then tells each segment which phrase it has
to derive. No task ever holds more than a segment's worth of turns or cells.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    right,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from reqsieve.llm import repair_grammar as grammar
from reqsieve.llm.frames import stage, sanitize_text
from reqsieve.llm.segments import (
    SEGMENT_COLUMNS,
    TURNS_PER_SEGMENT,
    merge_segments,
    with_segments,
)
from reqsieve.operators.frames import evaluate_once, record, with_column_evaluated_once
from reqsieve.operators.joins import join_group_aggregates

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
TURN_ORDER = ("turn", "role", "text")
# Most conversations have one of a few shapes, so a task remembers the parses of this many.
PLAN_CACHE_SIZE = 4_096

CELL_TYPE = pa.list_(pa.struct({"phrase": pa.string(), "cost": pa.int64()}))
STEP_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(STEP_TYPE)}
)


def _with_faults(rows: Column) -> Column:
    """Give each of a segment's ordered rows its first ``fault``, or null."""

    def judge(said: Column, row: Column, place: Column) -> Column:
        ending = right(btrim(row["text"], lit(WHITE_SPACE)), lit(1))
        is_repeat = row["said_before"] | (array_position(said, said[place]) <= place)
        fault = (
            when(ending == "", BLANK)
            .when(is_repeat, DUPLICATE)
            .when(~ending.isin(*SENTENCE_ENDS), TRUNCATED)
        )
        return row.withField("fault", fault)

    sayings = arrays_zip(rows["role"], rows["text"])
    return evaluate_once(
        sayings,
        lambda said: transform(rows, lambda row, place: judge(said, row, place)),
    )


def _role_initial(row: Column) -> Column:
    return left(row["role"], lit(1))


def _grammar_symbol(row: Column) -> Column:
    letter = when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise(
        grammar.OTHER_ROLE
    )
    is_sound = row["fault"].isNull()
    is_truncated = row["fault"] == TRUNCATED
    return (
        when(is_sound, letter)
        .when(is_truncated, upper(letter))
        .otherwise(grammar.UNUSABLE)
    )


def _group_by_segment(turns: DataFrame, said_before: Column) -> DataFrame:
    """One row per segment, with its ordered ``rows``, their ``symbols``, and whether it ``is_last``."""
    rows = sort_array(
        collect_list(struct(*TURN_ORDER, said_before.alias("said_before")))
    )
    segments = with_column_evaluated_once(
        turns.groupBy(*SEGMENT_COLUMNS).agg(rows.alias("rows")),
        "rows",
        _with_faults(col("rows")),
    )
    symbols = array_join(transform("rows", _grammar_symbol), "")
    return segments.withColumns(
        {"symbols": symbols, "is_last": col("segment_no") == col("n_segments") - 1}
    )


def _span_join_key(number: Column, n_spans: Column) -> Column:
    """A join key for one of the spans that a conversation has on some level."""
    return record(
        {"conv_id": col("conv_id"), "number": number, "n_spans": n_spans}
    ).alias("span")


def _resolve_span_goals(cells: DataFrame, width: int) -> DataFrame:
    """The phrase that each ``span`` derives in its conversation's best parse, given its abridged ``cell``."""

    def parse_run(run: pa.ListScalar) -> grammar.Cell:
        return grammar.parse([grammar.expand_cell(cell) for cell in run.as_py()])

    @arrow_udf(from_arrow_type(CELL_TYPE))
    def combine(runs: pa.Array) -> pa.Array:
        return pa.array(
            [grammar.compact_cell(parse_run(run)) for run in runs], CELL_TYPE
        )

    @arrow_udf("array<string>")
    def share_out(runs: pa.Array, goals: pa.Array) -> pa.Array:
        shares = []
        for cell, given in zip(map(parse_run, runs), goals.to_pylist()):
            goal = given or grammar.best_phrase(cell)
            _, _, speakers = cell[goal]
            shares.append(
                [first + last for first, last in pairwise(goal[0] + speakers)]
            )
        return pa.array(shares, pa.list_(pa.string()))

    parent = _span_join_key(
        expr(f"span.number div {width}"), expr(f"(span.n_spans - 1) div {width} + 1")
    )
    children = sort_array(collect_list(struct("span", "cell"))).alias("children")
    runs = stage(
        cells.withColumn("conv_id", col("span.conv_id")).groupBy(parent).agg(children)
    )
    unfinished = runs.where("span.n_spans > 1")
    if unfinished.isEmpty():
        runs = runs.withColumn("goal", lit(None).cast("string"))
    else:
        runs = runs.join(
            _resolve_span_goals(
                unfinished.withColumn("cell", combine("children.cell")), width
            ),
            "span",
            "left",
        )
    shared = runs.select(
        col("children.span").alias("span"),
        share_out("children.cell", "goal").alias("goal"),
    )
    return stage(shared.select(inline(arrays_zip("span", "goal"))))


def _group_by_segment_with_context(turns: DataFrame, width: int) -> DataFrame:
    """``_gather`` for conversations of several segments, adding the row ``before`` each and its ``goal``."""

    @arrow_udf(from_arrow_type(CELL_TYPE))
    def parse(symbols: pa.Array, is_last: pa.Array) -> pa.Array:
        cells = map(grammar.parse_rows, symbols.to_pylist(), is_last.to_pylist())
        return pa.array([grammar.compact_cell(cell) for cell in cells], CELL_TYPE)

    number = col("segment_no")
    n_segments = col("n_segments")
    said = turns.withColumn(
        "said", unhex(sha2(to_json(struct("conv_id", "role", "text")), 256))
    )
    firsts = stage(
        said.groupBy("said").agg(
            F.min(number).alias("first_segment"), F.count("*").alias("n_rows")
        )
    )
    traced = join_group_aggregates(said, firsts, ["said"], "n_rows", "segment_no")
    segments = stage(
        _group_by_segment(traced, col("first_segment") < number).select(
            "*", _span_join_key(number, n_segments)
        )
    )
    ends = segments.select(
        _span_join_key(number + 1, n_segments), element_at("rows", -1).alias("before")
    )
    goals = _resolve_span_goals(
        segments.select("span", parse("symbols", "is_last").alias("cell")), width
    )
    return segments.join(ends, "span", "left").join(goals, "span").drop("span")


def _plan_repair(symbols: str, is_last: bool, goal: str | None) -> dict:
    """A segment's repair. A step makes a turn of its ``source`` row, if any, and its new ``role``, if any."""
    cell = grammar.parse_rows(symbols, is_last)
    sources = count()
    steps = []
    cost, audit, speakers = cell[goal or grammar.best_phrase(cell)]
    for edit, speaker in zip(audit, speakers):
        source = None if edit == grammar.INSERT else next(sources)
        if edit != grammar.DELETE:
            steps.append(
                (source, None if edit == grammar.KEEP else grammar.NEW_ROLES[speaker])
            )
    return {"cost": cost, "audit": audit, "steps": steps}


def _repair_segments(segments: DataFrame, before: Column, goal: Column) -> DataFrame:
    @arrow_udf(from_arrow_type(PLAN_TYPE))
    def plan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        remembering = lru_cache(PLAN_CACHE_SIZE)(_plan_repair)
        for columns in batches:
            yield pa.array(
                list(map(remembering, *(column.to_pylist() for column in columns))),
                PLAN_TYPE,
            )

    rows = col("rows")

    def previous(place: Column) -> Column:
        return when(place > 0, rows[place - 1]).otherwise(before)

    def skipped_numbers(row: Column, place: Column) -> Column:
        return greatest(row["turn"] - previous(place)["turn"] - 1, lit(0))

    def is_illegal(row: Column, place: Column) -> Column:
        return ~concat(_role_initial(previous(place)), _role_initial(row)).isin(
            [s for s in grammar.STEPS if s[0] != "^"]
        )

    def repaired_turn(step: Column) -> Column:
        row = get(rows, step["source"])
        role = coalesce(step["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return record({"turn": row["turn"], "role": role, "text": text})

    return segments.withColumn("plan", plan("symbols", "is_last", goal)).select(
        *SEGMENT_COLUMNS,
        transform("plan.steps", repaired_turn).alias("turns"),
        aggregate(
            transform(rows, skipped_numbers), lit(0).cast("long"), lambda a, b: a + b
        ).alias("gaps"),
        *[
            expr(
                f"bigint(size(filter(rows.fault, fault -> fault = '{name}'))) AS {name}"
            )
            for name in FAULTS
        ],
        size(F.filter(rows, is_illegal)).cast("long").alias("illegal"),
        "plan.cost",
        "plan.audit",
    )


def repair_conversations(
    turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """One row per ``conv_id`` and ``segment_no``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    - ``turns``: the repaired ``role`` and ``text``, with the old ``turn`` number. An inserted turn is empty.
    - ``blank``, ``duplicate``, ``truncated``: the rows by their first fault, which is to have nothing but ASCII white
      space, to repeat the role and text of an earlier row, or not to end in ``.``, ``!`` or ``?``.
    - ``gaps``: the skipped turn numbers. ``illegal``: the rows whose role can't follow that of the row before.
    - ``cost`` and ``audit`` of the edits: Keep 0, Rerole 2, Delete 3 and Insert 2, plus 1 for a truncated row that
      stays. Blank and duplicate rows must go. Of equally cheap repairs, that with the least audit is taken.

    A role counts as system, user or assistant by its first letter. Rows are ordered by turn, null first, and then
    by role and text, so the second of two repeated rows is a duplicate. Null roles and texts are empty, null ids
    form one conversation, and a text's length changes nothing. Other columns are neither read nor returned.
    """
    rows = turns.select(
        "conv_id",
        col("turn").cast("long"),
        *[sanitize_text(name).alias(name) for name in TURN_ORDER[1:]],
    )
    placed = with_segments(rows, TURN_ORDER, turns_per_segment)
    whole = placed.where("n_segments = 1")
    cut = placed.where("n_segments > 1")
    repaired = _repair_segments(
        _group_by_segment(whole, lit(False)), lit(None), lit(None).cast("string")
    )
    if cut.isEmpty():
        return repaired
    return repaired.union(
        _repair_segments(
            _group_by_segment_with_context(cut, turns_per_segment),
            col("before"),
            col("goal"),
        )
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Per conversation: its counts, its ``audit``, and the ``repaired_sha256`` of its lines of ``role:text``.

    Any ``conv_id`` in ``expected`` that has no rows is reported as well, with nothing counted and no lines.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    report = merge_segments(
        repaired.withColumn("repaired_sha256", lines),
        COUNT_COLUMNS,
        ["repaired_sha256"],
        ["audit"],
        "\n",
    )
    if expected is None:
        return report
    wanted = expected.select(struct("conv_id").alias("conversation")).distinct()
    complete = report.withColumn("conversation", struct("conv_id")).join(
        wanted, "conversation", "full"
    )
    nothing = dict.fromkeys(COUNT_COLUMNS, lit(0)) | {
        "audit": lit(""),
        "repaired_sha256": sha2(lit(""), 256),
    }
    return complete.select(
        "conversation.conv_id",
        *[coalesce(name, nothing[name]).alias(name) for name in nothing],
    )
