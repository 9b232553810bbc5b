r"""Render conversations as training text that is verified to parse back into the same turns.

A user can inject a fake turn by typing a template's control strings. Every turn is therefore rendered,
reparsed and compared with its source. A turn that fails this round trip gets the minimum escaping needed:

1. a control string gets a backslash after its first character, so ``</s>`` becomes ``<\/s>``;
2. text that already looks escaped gets one more, so ``<\/s>`` becomes ``<\\/s>``.

The parser removes one such backslash. All other text, including other backslashes, is unchanged.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from shoptally.llm.frames import let
from shoptally.operators.frames import with_expensive_column

_BLOCK_CHARS = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``turn_start role role_end text turn_end``.

    The control strings are the three markers, stripped of whitespace, and the ``reserved`` strings.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not (self.turn_start.strip() and self.role_end and self.turn_end.strip()):
            raise ValueError(
                "A template needs all three markers, and only role_end may be white space."
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, which must not occur in a rendered role or text."""
        markers = self.turn_start, self.role_end, self.turn_end, *self.reserved
        return [marker.strip() for marker in markers if marker.strip()]


DEFAULT_TEMPLATE = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", ("<|endoftext|>",))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as one row per conversation; other columns are ignored.

    Returns ``conv_id``, ``part``, ``formatted``, the ``loss_mask`` as code point spans over the texts
    of the trained roles, the number of ``escaped_turns``, and ``round_trip``: whether the whole text
    parses back into its turns. The round trip always succeeds with the default template; it fails if a
    role contains a newline and the template uses a newline as its role delimiter.

    Each output row must fit in a task's memory. With ``turns_per_part``, longer conversations are split by
    turn number into parts that are rendered separately; otherwise ``part`` is 0.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows produce duplicate turns. Rows with a null ``conv_id`` form one conversation.
    Empty input returns an empty DataFrame.
    """
    part = (
        lit(0)
        if turns_per_part is None
        else call_function("div", col("turn"), lit(turns_per_part))
    )
    source_df = turns.select(
        "conv_id", part.cast("long").alias("part"), "turn", "role", "text"
    )
    source_df = source_df.fillna("", ["role", "text"])
    escaped_df = with_expensive_column(
        source_df, "safe", _escape_minimally(struct("role", "text"), template)
    )

    sort_keys = isnull("turn").alias("unnumbered"), "turn", "role", "text"
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = _render_turn(col("safe"), template)
    length = F.length("safe.text").cast("long")
    start = F.sum(F.length(rendered)).over(window) - len(template.turn_end) - length
    spans_df = escaped_df.withColumns(
        {"start": start, "length": length, "rendered": rendered}
    )

    conversations = spans_df.groupBy("conv_id", "part").agg(
        sort_array(
            collect_list(struct("start", "length", "role", "text", "rendered"))
        ).alias("turns"),
        count_if(col("safe") != struct("role", "text")).alias("escaped_turns"),
    )
    trained_turns = F.filter("turns", lambda turn: turn["role"].isin(*trained_roles))
    expected_turns = transform("turns", lambda turn: _fields(turn, "role", "text"))
    return with_expensive_column(
        conversations, "formatted", array_join("turns.rendered", "")
    ).select(
        "conv_id",
        "part",
        "formatted",
        transform(trained_turns, lambda turn: _fields(turn, "start", "length")).alias(
            "loss_mask"
        ),
        "escaped_turns",
        parse_turns(col("formatted"), template)
        .eqNullSafe(expected_turns)
        .alias("round_trip"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return each turn's unescaped ``role`` and ``text``, or null if the input does not fully match the template."""
    role, text = (
        _pattern_until([*template.controls, marker])
        for marker in (template.role_end, template.turn_end)
    )
    start, separator, end = map(
        _escape_regex, (template.turn_start, template.role_end, template.turn_end)
    )
    turn_pattern = lit(rf"\G{start}({role}{separator}{text}){end}")
    marker_bytes = len(template.turn_start.encode()) + len(template.turn_end.encode())

    def build_turn(parts: Column) -> Column:
        return struct(
            unescape(parts[0], template).alias("role"),
            unescape(parts[1], template).alias("text"),
        )

    def parse_if_fully_matched(bodies: Column) -> Column:
        matched_bytes = aggregate(
            bodies, lit(0), lambda acc, body: acc + octet_length(body) + marker_bytes
        )
        parsed_turns = transform(
            bodies, lambda body: let(split(body, separator, 2), build_turn)
        )
        return when(matched_bytes == octet_length(formatted), parsed_turns)

    return let(regexp_extract_all(formatted, turn_pattern, 1), parse_if_fully_matched)


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    # Finding a code point takes a scan from the start of the string, so spans are looked up in short blocks.
    def extract_span(span: Column, blocks: Column) -> Column:
        first_block, num_blocks = (
            floor(span[field] / _BLOCK_CHARS).cast("int")
            for field in ("start", "length")
        )
        block_text = array_join(F.slice(blocks, first_block + 1, num_blocks + 2), "")
        return unescape(
            substring(block_text, span["start"] % _BLOCK_CHARS + 1, span["length"]),
            template,
        )

    text_blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: transform(loss_mask, lambda span: extract_span(span, blocks)),
    )


def unescape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Undo the escaping of a role or text."""
    pattern = "|".join(
        rf"(?<={_escape_regex(control[0])}\\)(?=\\*+{_escape_regex(control[1:])})"
        for control in template.controls
    )
    return regexp_replace(text, rf"\\(?:{pattern})", "")


def _escape_minimally(turn: Column, template: ChatTemplate) -> Column:
    """Return the turn with the minimum escaping, if any, needed to round-trip through rendering and parsing."""

    def escape_turn(gap: str) -> Column:
        pattern = "|".join(
            f"{_escape_regex(control[0])}(?={gap}{_escape_regex(control[1:])})"
            for control in template.controls
        )
        return struct(
            *(
                regexp_replace(turn[field], pattern, r"$0\\").alias(field)
                for field in ("role", "text")
            )
        )

    def round_trips(candidate: Column) -> Column:
        return parse_turns(_render_turn(candidate, template), template) == array(turn)

    controls_only = escape_turn("")
    fully_escaped = escape_turn(r"\\*+")
    return (
        when(round_trips(turn), turn)
        .when(round_trips(controls_only), controls_only)
        .otherwise(fully_escaped)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    start, separator, end = map(
        lit, (template.turn_start, template.role_end, template.turn_end)
    )
    return concat(start, turn["role"], separator, turn["text"], end)


def _fields(struct_col: Column, *names: str) -> Column:
    return struct(*(struct_col[name].alias(name) for name in names))


def _pattern_until(delimiters: Sequence[str]) -> str:
    """Build a regex that matches all text before the first delimiter.

    It never backtracks, so it runs in linear time with constant stack depth.
    """
    first_chars = _escape_regex(sorted({delimiter[0] for delimiter in delimiters}))
    return f"[^{first_chars}]*+(?:(?!{'|'.join(map(_escape_regex, delimiters))})[{first_chars}][^{first_chars}]*+)*+"


def _escape_regex(characters: Iterable[str]) -> str:
    return "".join(
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in characters
    )
