r"""Formatting conversations as training windows under a token budget, in pure Spark SQL.

A turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent marker injection, a
backslash is added between any ``<`` and ``|`` separated by zero or more backslashes; other text is
unchanged. Roles are URL-encoded, which does not affect the standard ones.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, zero_if_null
from tunelens.llm.columns import text_or_empty
from tunelens.operators.sliced_window import SlicedWindow

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four letters or digits of a word, and one per other non-space."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^ ]"))


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    A window has at most ``tokens`` tokens, of which up to ``history_tokens`` repeat up to
    ``history_turns`` earlier turns. A new window always starts after every ``segment_turns`` turns,
    so that the segments of a very long conversation can be packed in parallel.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 128

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns <= self.segment_turns or self.segment_turns < 1:
            raise ValueError(
                "segment_turns must be positive and at least history_turns"
            )


def escape(text: ColumnOrName) -> Column:
    """Escape ``text`` so that it contains no ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Windows contain whole turns. A conversation's leading system turn starts each of its windows.
    It is followed by as much recent history as the budget allows, and then as many new turns as
    fit. Every turn is new in exactly one window. The output columns are:

    - ``conv_id``, and ``first_turn``, the 1-based position of the first new turn
    - ``text`` and ``n_tokens``
    - ``n_repeated``: the number of leading turns repeated from earlier windows
    - ``loss_spans``: 0-based ``start`` and ``length``, in characters, of each new assistant text
    - ``over_budget``: true if a single turn is too long; it is never truncated or dropped

    Null texts and roles are treated as empty. Null ``turn`` values sort first, ties are broken by
    role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    order_by = ["turn", "role", "text"]
    df = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    # Skewed conversations are sliced based on a sample, which only needs a prefix of each text.
    sampling_df = df.withColumn("text", F.left("text", F.lit(16)))
    token_count = (count_tokens(escape("text")) + TEMPLATE_TOKENS).cast("long")
    indexed_turns = (
        SlicedWindow.over(
            df.withColumn("tokens", token_count), ["conv_id"], order_by, sampling_df
        )
        .running(sums={"place": F.lit(1), "through": "tokens"})
        .rows.select("conv_id", "place", _turn_with_offsets().alias("turn"))
    )

    # Replicate the last turns of each segment into the next one as its history.
    first_segment = F.floor((F.col("place") - 1) / budget.segment_turns)
    last_segment = F.floor(
        (F.col("place") - 1 + budget.history_turns) / budget.segment_turns
    )
    segments = (
        indexed_turns.withColumn(
            "segment", F.explode(F.sequence(first_segment, last_segment))
        )
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .join(_system_turns(df, token_count, budget), "conv_id", "left")
    )
    first_turn = F.col("turns")[0]
    segments = segments.withColumn(
        "system", F.coalesce(F.when(first_turn.pinned, first_turn), "system")
    )
    windows = segments.select(
        "conv_id", F.inline(F.transform(_window_spans(budget), _window_turns))
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join("turns.formatted", "").alias("text"),
        n_tokens.alias("n_tokens"),
        "n_repeated",
        _loss_spans().alias("loss_spans"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding their new ``turns`` (role, text) and their ``loss_text``."""
    start = re.escape(TURN_START)
    end = re.escape(TURN_END)
    raw_turns = F.regexp_extract_all("text", F.lit(f"(?s){start}(.*?){end}"))

    def parse_turn(turn: Column) -> Column:
        role, text = (F.split(turn, "\n", 2)[index] for index in (0, 1))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substring("text", span["start"] + 1, span["length"]))

    new_turns = F.filter(raw_turns, lambda _, index: index >= F.col("n_repeated"))
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return windows.withColumns(
        {"turns": F.transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation for reconciliation with the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers all text in the loss spans. SHA-256 cannot be partially aggregated, so
    unlike formatting, this check requires each conversation to fit in a single row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part = F.struct("first_turn", F.array_join(lines, "").alias("lines"), "loss_text")
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_with_offsets() -> Column:
    """Build a turn struct with its position, token count and running token total (``through``)."""
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    return F.struct(
        "place",
        "tokens",
        "through",
        ((F.col("place") == 1) & (F.col("role") == "system")).alias("pinned"),
        (F.col("role") == "assistant").alias("is_target"),
        F.concat(header, escape("text"), F.lit(TURN_END)).alias("formatted"),
    )


def _system_turns(
    df: DataFrame, token_count: Column, budget: WindowBudget
) -> DataFrame:
    """Return the leading ``system`` turn of each conversation that has more than one segment."""
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    return (
        df.groupBy("conv_id")
        .agg(
            F.min(F.struct("turn", "role", system_text)).alias("first"),
            F.count("*").alias("n"),
        )
        .filter((F.col("n") > budget.segment_turns) & (F.col("first.role") == "system"))
        .select("conv_id", "first.*", F.lit(1).cast("long").alias("place"))
        .withColumns({"tokens": token_count, "through": token_count})
        .select("conv_id", _turn_with_offsets().alias("system"))
    )


def _window_spans(budget: WindowBudget) -> Column:
    """Compute a segment's window boundaries as indices into ``turns``.

    ``history`` and ``new`` are the start indices of the repeated and new turns, and ``stop`` is the
    exclusive end. Each window takes all turns whose prefix sum from its start fits the budget.
    """
    turns = F.col("turns")

    def tokens_before(turn: Column) -> Column:
        return turn.through - turn.tokens

    def build_span(new_start: Column) -> Column:
        first = turns[new_start]
        capacity = budget.tokens - F.when(first.pinned, 0).otherwise(
            zero_if_null("system.tokens")
        )
        min_offset = tokens_before(first) - F.least(
            capacity - first.tokens, F.lit(budget.history_tokens)
        )
        lookback = F.least(new_start, F.lit(budget.history_turns))
        recent = F.slice(turns, new_start - lookback + 1, lookback)
        history = F.filter(
            recent, lambda turn: (tokens_before(turn) >= min_offset) & ~turn.pinned
        )
        history_start = new_start - F.size(history)
        in_budget = F.filter(
            turns,
            lambda turn: turn.through <= tokens_before(turns[history_start]) + capacity,
        )
        stop = F.greatest(F.size(in_budget), new_start + 1)
        return F.struct(
            history_start.alias("history"), new_start.alias("new"), stop.alias("stop")
        )

    def append_span(spans: Column, index: Column) -> Column:
        in_segment = turns[index].place > F.col("segment") * budget.segment_turns
        is_unassigned = index >= zero_if_null(
            F.try_element_at(spans, F.lit(-1))["stop"]
        )
        return F.when(
            in_segment & is_unassigned, F.array_append(spans, build_span(index))
        ).otherwise(spans)

    empty_spans = F.array().cast("array<struct<history: int, new: int, stop: int>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), empty_spans, append_span
    )


def _window_turns(span: Column) -> Column:
    first = F.col("turns")[span["new"]]
    pinned = F.array_compact(F.array(F.when(~first.pinned, F.col("system"))))
    span_turns = F.slice("turns", span["history"] + 1, span["stop"] - span["history"])
    return F.struct(
        first.place.alias("first_turn"),
        (F.size(pinned) + span["new"] - span["history"]).alias("n_repeated"),
        F.concat(pinned, span_turns).alias("turns"),
    )


def _loss_spans() -> Column:
    header_length = len(f"{TURN_START}assistant\n")

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = F.length(turn.formatted)
        span = F.struct(
            (acc["offset"] + header_length).alias("start"),
            (length - header_length - len(TURN_END)).alias("length"),
        )
        is_masked = ~turn.is_target | (turn.place < F.col("first_turn"))
        spans = F.when(is_masked, acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct((acc["offset"] + length).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate("turns", initial, accumulate_spans, lambda acc: acc["spans"])
