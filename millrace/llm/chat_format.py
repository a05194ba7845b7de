"""Split conversations into training windows under a token budget, using only built-in Spark functions.

A running token count gives each turn an offset, and the offsets are binned into fixed-width cells. The turns in a
cell are the new turns of one window. The window also includes the system turn and as many preceding turns as the
history limit and the budget allow. Only new turns contribute to the loss, so each response is trained on once.

A turn's own offsets determine its cell and the later cells where it may appear as history. No step needs a whole
conversation in memory, because the budget bounds the number of turns per cell.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import select_turns
from millrace.operators.joins import attach
from millrace.operators.ordering import with_running_total
from millrace.runtime import materialize_counted

# Longer conversations are range-partitioned so that their running totals are computed across multiple tasks.
MAX_TURNS_PER_TASK = 50_000

_TURN_SORT_COLUMNS = ["turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    A marker inside a role or text is escaped by inserting a backslash after its first character. If backslashes are
    already there, one more is added, so escaping is reversible. All other text is unchanged.

    Attributes:
        turn_tokens: per-turn token overhead for the markers and the role.
        system_role: a conversation's first turn is included in all of its windows if it has this role.
        target_role: the role whose text contributes to the loss.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>\n"
    turn_tokens: int = 4
    system_role: str = "system"
    target_role: str = "assistant"

    def __post_init__(self):
        markers = self._markers
        first_char = self.turn_start[:1]
        if any(
            len(marker) < 2 or marker.rfind(first_char) != 0 or "\\" in marker
            for marker in markers
        ):
            raise ValueError(
                "markers need one first character that occurs nowhere else in them, and no backslash"
            )
        if any(a.startswith(b) for a, b in itertools.permutations(markers, 2)):
            raise ValueError("no marker may start with another")
        if self.turn_tokens < 1:
            raise ValueError("a turn costs at least one token")

    @property
    def _markers(self) -> list[str]:
        return [
            marker.rstrip()
            for marker in (self.turn_start, self.text_start, self.turn_end)
        ]

    def _after_lead(self, escape_pattern: str) -> str:
        """Build a regex that matches a marker's first character followed by ``escape_pattern``.

        A lookahead requires the rest of the marker, optionally preceded by backslashes.
        """
        suffixes = "|".join(_quote_regex(marker[1:]) for marker in self._markers)
        return rf"({_quote_regex(self.turn_start[0])}){escape_pattern}(?=\\*+(?:{suffixes}))"

    def escape(self, text: Column) -> Column:
        """Escape all template markers in ``text``."""
        return F.regexp_replace(text, self._after_lead(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._after_lead(r"\\"), "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of turns, with ``role`` and ``text`` already escaped, as a single string."""
        turn_start, text_start, turn_end = map(
            F.lit, (self.turn_start, self.text_start, self.turn_end)
        )
        return F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(
                    turn_start, turn.role, text_start, turn.text, turn_end
                ),
            ),
            "",
        )

    def loss_spans(self, turns: Column, is_new: Callable[[Column], Column]) -> Column:
        """Return the text spans of new target-role turns in the output of :meth:`render`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.at + F.length(turn.role) + len(self.turn_start + self.text_start)
            )
            end = start + F.length(turn.text)
            extended_spans = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                is_new(turn) & (turn.role == self.target_role), extended_spans
            ).otherwise(acc.spans)
            return F.struct(
                (end + len(self.turn_end)).alias("at"), spans.alias("spans")
            )

        initial_value = F.expr(
            "struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return F.aggregate(turns, initial_value, accumulate_spans).spans

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), "")
        return F.transform(
            F.transform(
                turns, lambda turn: F.split(turn, _quote_regex(self.text_start), 2)
            ),
            parse_turn,
        )

    def targets(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def estimate_token_count(text: Column) -> Column:
    """Count one token per run of up to 16 letters or digits, and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,16}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: int = 4096,
    history: int = 1024,
    template: ChatTemplate = ChatTemplate(),
    tokens: Callable[[Column], Column] = estimate_token_count,
    max_task_turns: int = MAX_TURNS_PER_TASK,
) -> DataFrame:
    """Return one row per window of up to ``budget`` tokens, overlapping by up to ``history`` tokens of whole turns.

    The output has ``conv_id``; the token ``offset`` of the first new turn, which orders the windows; the formatted
    ``text``; ``loss_spans`` in code points, with exclusive ends; ``n_tokens``; ``n_turns``, of which the first
    ``n_repeated`` also appear in earlier windows; and ``over_budget``. A conversation within the budget produces one
    window. History uses at most half of the budget left after the system turn. ``tokens`` counts the tokens in
    escaped text.

    Text is never truncated. A turn that does not fit alongside the system turn gets a window without history,
    flagged ``over_budget``. Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input produces no windows.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive, and the history must not be negative"
        )
    turns = select_turns(conversations)
    token_count = (
        F.greatest(tokens(template.escape(F.col("text"))), F.lit(0)).cast("long")
        + template.turn_tokens
    )
    counted_df = turns.withColumn("n_tokens", token_count)
    system_turn = F.when(
        F.col("role") == template.system_role, F.struct("role", "text", "n_tokens")
    )
    long_convs_df, n_long_convs = materialize_counted(
        turns.groupBy("conv_id").count().filter(F.col("count") > max_task_turns)
    )

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    short_convs_df = (
        counted_df.join(long_convs_df, "conv_id", "left_anti")
        if n_long_convs
        else counted_df
    )
    cumulative_df = short_convs_df.withColumns(
        {
            "total": F.sum("n_tokens").over(running_window),
            "system": F.first(system_turn).over(running_window),
        }
    )
    windows_df = _windows(cumulative_df, budget, history, template)
    if not n_long_convs:
        return windows_df
    cumulative_df = with_running_total(
        counted_df.join(long_convs_df, "conv_id", "left_semi"),
        "n_tokens",
        _TURN_SORT_COLUMNS,
        "total",
        ["conv_id"],
    )
    system_turns_df = cumulative_df.filter("total = n_tokens").select(
        "conv_id", system_turn.alias("system")
    )
    return windows_df.union(
        _windows(
            attach(cumulative_df, system_turns_df, "conv_id"), budget, history, template
        )
    )


def _windows(
    cumulative_df: DataFrame, budget: int, history: int, template: ChatTemplate
) -> DataFrame:
    """Build windows from turns annotated with a running token ``total`` and their conversation's ``system`` turn."""
    # Only the last turn of a cell can exceed the available budget. If it does, it moves to its own window.
    single_span = "array(struct(first, end))"
    split_spans = "array(struct(first, last AS end), struct(last AS first, end))"
    spans_expr = f"inline(IF(end - first > room AND last > first, {split_spans}, {single_span})) AS (offset, stop)"
    history_start = "least(offset, greatest(offset - reach, stop - room))"
    spans_df = _cells(cumulative_df, budget, history).selectExpr("*", spans_expr)
    window_turns_df = spans_df.selectExpr(
        "conv_id",
        "offset",
        "IF(system IS NULL, array(), array(struct(0L AS start, system.*))) AS retained",
        f"filter(turns, turn -> turn.start >= {history_start} AND turn.start < stop) AS turns",
    )

    def escape_turn(turn: Column) -> Column:
        return turn.withField("role", template.escape(turn.role)).withField(
            "text", template.escape(turn.text)
        )

    def is_new(turn: Column) -> Column:
        return turn.start >= F.col("offset")

    windows_df = window_turns_df.withColumn(
        "turns", F.transform(F.concat("retained", "turns"), escape_turn)
    ).select(
        "conv_id",
        "offset",
        template.render(F.col("turns")).alias("text"),
        template.loss_spans(F.col("turns"), is_new).alias("loss_spans"),
        F.expr(
            "aggregate(turns, 0L, (total, turn) -> total + turn.n_tokens) AS n_tokens"
        ),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda turn: ~is_new(turn))).alias("n_repeated"),
    )
    return windows_df.withColumn("over_budget", F.col("n_tokens") > budget)


def _cells(cumulative_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns into cells, collecting each cell's new turns and candidate history in ``turns``.

    ``first`` and ``last`` are the start offsets of the first and last new turns, and ``end`` is where they end.
    Offsets exclude the system turn. The first cell spans ``room``, the budget left after the system turn, and later
    cells are narrower by ``reach``, the effective history limit. A turn is assigned to the cell where it ends or, if
    it is longer than ``reach``, where its first ``reach`` tokens end.
    """

    def build_cell_expr(offset: str) -> str:
        return f"greatest(({offset} - reach - 1) div (room - reach), 0)"

    offsets_df = cumulative_df.selectExpr(
        "*",
        f"greatest({budget} - coalesce(system.n_tokens, 0), 1) AS room",
        f"least({history}, room div 2) AS reach",
        "total - coalesce(system.n_tokens, 0) AS end",
        "greatest(end - n_tokens, 0) AS start",
        f"{build_cell_expr('least(end, start + greatest(reach, 1))')} AS home",
    )
    explode_expr = f"explode(sequence(home, IF(n_tokens <= reach, {build_cell_expr('start + 2 * reach')}, home))) AS cell"
    cells_df = (
        offsets_df.selectExpr("*", explode_expr)
        .groupBy("conv_id", "cell", "room", "reach")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(end > 0, struct(start, role, text, n_tokens), NULL))) AS turns"
            ),
            F.expr("first(system) AS system"),
            F.expr("min(IF(cell = home, start, NULL)) AS first"),
            F.expr("max(start) AS last"),
            F.expr("max(end) AS end"),
        )
    )
    return cells_df.filter("first IS NOT NULL")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
