"""Convert conversations into training examples, one per assistant reply."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.llm.arrays import row_sums, mark_run_starts
from seatledger.llm.tasks import SLICE_BYTES, prepare_tasks
from seatledger.operators.relational import aggregate
from seatledger.runtime import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    control token. This prevents turn injection and is reversed by ``unescape``. ``reserved`` lists additional
    strings that a tokenizer would interpret as control tokens.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<unk>",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and an opener used nowhere else"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        return self._special.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (``role``, ``text``) structs."""
        start, role_end, end = map(re.escape, self.controls[:3])
        pattern = lit(f"(?s){start}(.*?){role_end}(.*?){end}")
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ("\\", *self.controls))))


def unescape(escaped: Column) -> Column:
    return regexp_replace(escaped, r"(?s)\\(.)", "$1")


def expand_replies(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_turn_end: bool = True,
    keep_unanswered: bool = False,
    turns_per_task: int = 128,
) -> DataFrame:
    """Build one example per reply in (``conv_id``, ``turn``, ``role``, ``text``), with all prior turns as context.

    Returns ``conv_id``, ``example`` (zero-based), ``n_turns``, ``text``, ``is_whole`` (contains every turn) and the
    loss mask as the code point range [``loss_start``, ``loss_end``). The mask covers the final reply and, with
    ``train_turn_end``, the end-of-turn token so the model learns to stop. Earlier replies are context only, so each
    contributes to the loss exactly once. Turns after the last reply provide no training signal;
    ``keep_unanswered`` keeps them in an example with an empty mask.

    Turns are shuffled once and streamed, and a task holds only the example it is writing. Because examples repeat
    their context, output size is quadratic in a conversation's turn count. Long conversations are therefore
    salted, with their examples distributed round-robin across one task per ``turns_per_task`` turns.

    Null roles and texts are treated as empty strings, and texts are never truncated. Turns are ordered by ``turn``
    (nulls last), then role, then text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input produces no examples.
    """
    prepare_tasks(conversations.sparkSession)
    schema = StructType.fromDDL(
        f"""conv_id {conversations.schema["conv_id"].dataType.simpleString()}, example long, n_turns long,
        text string, loss_start long, loss_end long, is_whole boolean"""
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_examples(turns: Iterator[dict]) -> Iterator[dict]:
        context, example_index = [], -1
        for turn, next_turn in pairwise(chain(turns, [None])):
            role = template.escape(turn["role"])
            body = template.escape(turn["text"])
            context.append(
                template.turn_start
                + role
                + template.role_end
                + body
                + template.turn_end
            )
            is_reply = turn["role"] == target_role
            if not (is_reply or keep_unanswered and next_turn is None):
                continue
            example_index += 1
            if example_index % turn["hands"] == turn["hand"]:
                text = "".join(context)
                reply_end = len(text) - len(template.turn_end)
                mask = (
                    (reply_end - len(body), len(text) if train_turn_end else reply_end)
                    if is_reply
                    else (0, 0)
                )
                yield dict(
                    zip(
                        schema.names,
                        (
                            turn["conv_id"],
                            example_index,
                            len(context),
                            text,
                            *mask,
                            next_turn is None,
                        ),
                    )
                )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        turns = (turn for batch in batches for turn in batch.to_pylist())
        for _, conversation in groupby(turns, itemgetter("conv_id", "hand")):
            for example in generate_examples(conversation):
                buffer.append(example)
                buffer_size += len(example["text"])
                if buffer_size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    valid_turns = conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    salt_counts = aggregate(
        valid_turns, ["conv_id"], f"ceil(count(*) / {turns_per_task}) AS hands"
    ).where("hands > 1")
    # Materialize so Spark sees how few long conversations there are and broadcasts them without shuffling the turns.
    salted = valid_turns.join(
        materialize(salt_counts, "long-conversations"), "conv_id", "left"
    ).fillna({"hands": 1})
    salted = salted.selectExpr(
        "*", "explode(sequence(0, hands - 1)) AS hand"
    ).repartition("conv_id", "hand")
    sorted_turns = salted.sortWithinPartitions(
        "conv_id", "hand", asc_nulls_last("turn"), "role", "text"
    )
    return sorted_turns.mapInArrow(expand_batches, schema)


def summarize_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarize each conversation's examples from their text and loss masks, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) come from parsing the ``is_whole``
    example, if any. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks, in order.

    Conversations whose examples are contiguous and ordered are hashed within their partition. Only the rest have
    their target text shuffled, so input may be in any order. A duplicate or missing example changes the digest.
    """
    prepare_tasks(examples.sparkSession)
    parsed = examples.select(
        "conv_id",
        "example",
        length("text").alias("chars"),
        when(col("is_whole"), template.turns(col("text"))).alias("turns"),
        unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias(
            "trained"
        ),
    )
    hashed = parsed.selectExpr(
        "* EXCEPT (turns)",
        "CAST(array_size(turns) AS BIGINT) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), ''), 256) AS digest",
    )
    runs = hashed.mapInArrow(
        lambda batches: map(_merge_consecutive_examples, batches),
        f"""conv_id {examples.schema["conv_id"].dataType.simpleString()}, example long, n_examples long, chars long,
        n_turns long, digest string, trained string""",
    ).selectExpr("*", "example = 0 AND digest IS NOT NULL AS is_complete")
    # collect_list is bounded: a conversation's combined target text is no longer than its last example.
    merged_text = "array_join(sort_array(collect_list(if(is_complete, NULL, struct(example, trained)))).trained, '')"
    return aggregate(
        runs,
        ["conv_id"],
        "max(n_turns) AS n_turns",
        "max(digest) AS turns_sha256",
        "sum(length(trained)) AS loss_chars",
        f"""coalesce(if(count(*) = 1, max(if(is_complete, sha2(trained, 256), NULL)), NULL), sha2({merged_text}, 256))
            AS loss_sha256""",
        "sum(chars) AS formatted_chars",
        "sum(n_examples) AS n_examples",
    )


def _merge_consecutive_examples(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each run of consecutive examples in a conversation into one row, keyed by its first example index."""
    conv_codes = (
        examples["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    run_starts = np.flatnonzero(
        mark_run_starts(
            conv_codes, examples["example"].to_numpy() - np.arange(len(examples))
        )
    )
    offsets = np.append(run_starts, len(examples))
    return pa.record_batch(
        {
            **{
                name: examples[name].take(run_starts) for name in ("conv_id", "example")
            },
            "n_examples": np.diff(offsets),
            "chars": row_sums(examples["chars"].to_numpy().astype(np.int64), offsets),
            **{
                name: examples[name].take(offsets[1:] - 1)
                for name in ("n_turns", "digest")
            },
            "trained": pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, examples["trained"].cast(pa.string())
                ),
                "",
            ),
        }
    )
