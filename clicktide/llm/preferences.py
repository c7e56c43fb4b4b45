"""Format preference pairs as one prompt and two loss-masked completions for preference optimisation.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two delimiters get special token ids after the
vocabulary. Roles and texts are encoded separately from them, so a literal delimiter in a text cannot end its turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import map_column_batches, scratch_name
from clicktide.llm.bpe import Vocabulary
from clicktide.llm.tokenizing import ID_TYPE
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import RowOrder, preceding_sum
from clicktide.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"

_OUTPUT_SCHEMA = """
    shared_turns int, usable boolean, prompt string, prompt_ids array<int>,
    chosen_completion string, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_completion string, rejected_ids array<int>, rejected_mask array<boolean>
"""


class _RenderedText(NamedTuple):
    text: str
    ids: np.ndarray
    mask: np.ndarray


def turn_delimiter_ids(vocabulary: Vocabulary) -> tuple[int, int]:
    """Return the turn start and end token ids. The first id after the vocabulary is reserved for end-of-text."""
    return vocabulary.size + 1, vocabulary.size + 2


def group_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id``, ``part`` and an array of ``turns``.

    Conversations are split into parts (numbered from 0) of up to ``turns_per_part`` turns, so that no row or task holds
    all of a very long one. Duplicate rows and rows with a null ``conv_id`` are dropped. Turns are ordered by number,
    nulls last. Ties are broken by a content hash when assigning parts, and by role and text within a part.
    """
    sort_keys = {
        "unnumbered": F.isnull("turn").cast("int"),
        "number": F.zeroifnull("turn"),
        "content": F.xxhash64(F.isnull("role"), "role", "text"),
    }
    keyed = turns.select(
        "conv_id",
        "role",
        "text",
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    keyed = keyed.dropna(subset="conv_id")
    ranked = RowOrder.of(keyed, ["conv_id"], list(sort_keys)).running(
        keyed.distinct(), place=preceding_sum(F.lit(1))
    )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(unnumbered, number, role, text)))"
    )
    messages = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text")),
    )
    return ranked.groupBy("conv_id", F.expr(f"place DIV {turns_per_part} AS part")).agg(
        messages.alias("turns")
    )


def with_conversation_totals(parts: DataFrame, **totals: Column) -> DataFrame:
    """Add one column per keyword argument, aggregated over all rows with the same ``conv_id``.

    The join key is salted by part to spread a conversation across tasks, and its totals are replicated for each salt.
    """
    salt = scratch_name("salt")
    salted = parts.withColumn(
        salt, F.pmod(F.zeroifnull("part"), get_shuffle_partitions(parts.sparkSession))
    )
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    conv_totals = salted.groupBy("conv_id").agg(
        F.collect_set(salt).alias(salt), *agg_exprs
    )
    return lookup_join(
        salted, conv_totals.withColumn(salt, F.explode(salt)), ["conv_id", salt], "left"
    ).drop(salt)


def format_preferences(
    pairs: DataFrame,
    vocabulary: Vocabulary,
    chosen: str = "chosen",
    rejected: str = "rejected",
    trained_role: str = "assistant",
) -> DataFrame:
    """Split each pair of conversations (arrays of ``role`` and ``text``) at the first differing turn.

    Adds ``shared_turns``, ``prompt`` and ``prompt_ids`` for the common prefix, and ``_completion``, ``_ids`` and
    ``_mask`` columns for the remaining turns of both ``chosen`` and ``rejected``. The mask is true for tokens that
    contribute to the loss: the text and end delimiter of turns by ``trained_role``. A pair is ``usable`` if both
    completions contain such tokens, so a pair of identical conversations is not.

    No rows are dropped or truncated. A null conversation is treated as having no turns, a null role as ``unknown`` and
    a null text as empty. Input columns with the same names as the output columns are overwritten.
    """
    pair_col = _pair_struct(chosen, rejected, forked=F.lit(False))
    return map_column_batches(
        pairs,
        pair_col,
        _OUTPUT_SCHEMA,
        lambda: _Formatter(vocabulary, trained_role).format,
    )


def format_preferences_in_parts(
    parts: DataFrame,
    vocabulary: Vocabulary,
    chosen: str = "chosen",
    rejected: str = "rejected",
    trained_role: str = "assistant",
) -> DataFrame:
    """Like :func:`format_preferences`, for pairs split into rows keyed by ``conv_id`` and ``part`` with aligned turns.

    Concatenating or summing an output column over a pair's parts, in order, gives the result for the unsplit pair: no
    turn counts as shared after the first differing part. ``usable`` is computed for the whole pair and repeated on each
    of its parts. A null part is treated as part 0.
    """
    part = F.zeroifnull("part")
    sides = (_fill_conversation_nulls(chosen), _fill_conversation_nulls(rejected))
    first_diff, last_chosen, last_rejected = map(
        scratch_name, ("fork", "last_chosen", "last_rejected")
    )

    def find_positions(flags: Column) -> Column:
        return F.transform(flags, lambda flag, idx: F.when(flag, F.array(part, idx)))

    def find_last_trained(turns: Column) -> Column:
        return F.array_max(
            find_positions(F.transform(turns, lambda turn: turn[0] == trained_role))
        )

    diff_pos = F.array_min(
        find_positions(F.zip_with(*sides, lambda left, right: ~left.eqNullSafe(right)))
    )
    exprs = {
        first_diff: diff_pos,
        last_chosen: find_last_trained(sides[0]),
        last_rejected: find_last_trained(sides[1]),
    }
    # Project the per-part positions into separate columns so that the aggregation does not sort the turns.
    with_positions = parts.withColumns(
        {f"{name}_own": expr for name, expr in exprs.items()}
    )
    totals = {
        name: (F.min if name == first_diff else F.max)(f"{name}_own") for name in exprs
    }
    pairs = with_conversation_totals(with_positions, **totals).drop(
        *(f"{name}_own" for name in exprs)
    )

    pair_col = _pair_struct(
        chosen, rejected, forked=(F.col(first_diff)[0] < part).eqNullSafe(True)
    )
    usable = (
        (F.col(last_chosen) >= F.col(first_diff))
        & (F.col(last_rejected) >= F.col(first_diff))
    ).eqNullSafe(True)
    formatted = map_column_batches(
        pairs,
        pair_col,
        _OUTPUT_SCHEMA,
        lambda: _Formatter(vocabulary, trained_role).format,
    )
    return formatted.withColumn("usable", usable).drop(*exprs)


def _pair_struct(chosen: str, rejected: str, forked: Column) -> Column:
    sides = (
        _fill_conversation_nulls(chosen).alias("chosen"),
        _fill_conversation_nulls(rejected).alias("rejected"),
    )
    return F.struct(*sides, forked.alias("forked"))


def _fill_conversation_nulls(conversation_col: str) -> Column:
    def fill_turn_nulls(turn: Column) -> Column:
        fields = (
            F.coalesce(turn.role, F.lit(UNKNOWN_ROLE)),
            F.coalesce(turn.text, F.lit("")),
        )
        return F.array(*map(F.make_valid_utf8, fields))

    return F.coalesce(F.transform(conversation_col, fill_turn_nulls), F.array())


class _Formatter:
    def __init__(self, vocabulary: Vocabulary, trained_role: str) -> None:
        self._encoder = vocabulary.encoder()
        self._trained_role = trained_role
        self._start_id, self._end_id = turn_delimiter_ids(vocabulary)

    def format(self, batch: pa.StructArray) -> list[Sequence]:
        *conversations, forked_flags = (
            column.to_pylist() for column in batch.flatten()
        )
        sides = [[list(map(tuple, turns)) for turns in side] for side in conversations]
        distinct_turns = list(
            {turn for side in sides for turns in side for turn in turns}
        )
        rendered = dict(zip(distinct_turns, self._render(distinct_turns), strict=True))
        rows = []
        for chosen, rejected, forked in zip(*sides, forked_flags, strict=True):
            max_shared = 0 if forked else min(len(chosen), len(rejected))
            num_shared = next(
                (i for i in range(max_shared) if chosen[i] != rejected[i]), max_shared
            )
            parts = (chosen[:num_shared], chosen[num_shared:], rejected[num_shared:])
            prompt, chosen_output, rejected_output = (
                _concat_turns([rendered[t] for t in part]) for part in parts
            )
            usable = bool(chosen_output.mask.any() and rejected_output.mask.any())
            rows.append(
                (
                    num_shared,
                    usable,
                    prompt.text,
                    prompt.ids,
                    *chosen_output,
                    *rejected_output,
                )
            )
        return list(zip(*rows, strict=True))

    def _render(self, turns: list[tuple[str, str]]) -> Iterator[_RenderedText]:
        strings = pa.array(
            ["\n", *(string for role, text in turns for string in (f"{role}\n", text))]
        )
        newline_ids, *encoded = (
            np.frombuffer(ids, ID_TYPE) for ids in self._encoder(strings).to_pylist()
        )
        for (role, text), header, body in zip(
            turns, encoded[::2], encoded[1::2], strict=True
        ):
            ids = np.concatenate(
                [[self._start_id], header, body, [self._end_id], newline_ids]
            ).astype(np.int32)
            mask = np.zeros(len(ids), bool)
            mask[1 + len(header) : -len(newline_ids)] = role == self._trained_role
            yield _RenderedText(f"{TURN_START}{role}\n{text}{TURN_END}\n", ids, mask)


def _concat_turns(turns: list[_RenderedText]) -> _RenderedText:
    texts, ids, masks = zip(
        _RenderedText("", np.zeros(0, np.int32), np.zeros(0, bool)), *turns, strict=True
    )
    return _RenderedText("".join(texts), np.concatenate(ids), np.concatenate(masks))
