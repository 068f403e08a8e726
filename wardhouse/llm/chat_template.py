r"""Render canonical turns as training text with a loss mask, and parse them back.

    ### user: Is \1 a heading?</turn>
    ### assistant: Yes.</turn>

Delimiters inside a role or text are escaped so that content cannot inject a turn. Parsing restores
the original text exactly.
"""

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.llm.execution import prepare_workers

TURN_MARK, ROLE_END, TURN_END = "###", ": ", "</turn>"

# The backslash must come first so that it is escaped first and unescaped last.
_TEXT_ESCAPES = {"\\": r"\0", TURN_MARK: r"\1", TURN_END: r"\2"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ROLE_END: r"\3"}


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", part_turns: int = 1024
) -> DataFrame:
    """Render each conversation as ``formatted`` text, with ``loss_spans`` marking the text of ``target_role``.

    A span has a zero-based ``start`` and a ``length`` in code points. Each conversation yields one row, unless
    it is longer than ``part_turns``. In that case it is split at turn boundaries into rows that are ordered by
    ``part`` and built by different tasks.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    blocks = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit((1 << 63) - 1)).alias(
            "block"
        ),
    )
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    header = F.concat(
        F.lit(f"{TURN_MARK} "), _escape("role", _ROLE_ESCAPES), F.lit(ROLE_END)
    )
    body = _escape("text", _TEXT_ESCAPES)
    rendered = blocks.select(
        "conv_id",
        "block",
        F.row_number().over(turn_window).alias("place"),
        F.concat(header, body, F.lit(f"{TURN_END}\n")).alias("formatted"),
        F.when(F.col("role") == target_role, F.length(body)).alias("length"),
    )

    # Turn numbers may repeat, so split each block again by row count. This needs no extra shuffle.
    pieces = rendered.withColumn("piece", F.floor((F.col("place") - 1) / part_turns))
    end_offset = F.sum(F.length("formatted")).over(
        Window.partitionBy("conv_id", "block", "piece").orderBy("place")
    )
    with_offsets = pieces.withColumn(
        "start", (end_offset - len(TURN_END) - 1 - F.col("length")).cast("int")
    )
    parts = with_offsets.groupBy("conv_id", "block", "piece").agg(
        F.concat_ws(
            "",
            F.sort_array(F.collect_list(F.struct("place", "formatted")))["formatted"],
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("length") > 0, F.struct("start", "length")))
        ).alias("loss_spans"),
    )
    return parts.select(
        "conv_id", F.struct("block", "piece").alias("part"), "formatted", "loss_spans"
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and a ``text``."""
    raw_turns = F.filter(F.split(formatted, f"{TURN_END}\n"), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_MARK) + 2))
        text = F.substr(turn, F.length(header) + len(ROLE_END) + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(raw_turns, parse_turn)


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    spans = F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.concat_ws("", spans)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile each against its source.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns, and
    ``loss_sha256`` hashes the ``loss_chars`` code points in the loss spans. Partial digests cannot be merged,
    so all parts of a conversation stream through one task, which holds one batch in memory at a time.
    """
    prepare_workers(parts.sparkSession)
    turns = parse_turns("formatted")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = parts.select(
        "conv_id",
        "part",
        F.size(turns).alias("n_turns"),
        F.concat_ws("", lines).alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(metrics_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for summaries in batched(
            (_summarise(*conversation) for conversation in conversations), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(summaries), arrow_schema)

    return (
        parsed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(summarise_partition, schema)
    )


def _summarise(conv_id: object, parts: Iterator[dict]) -> dict:
    summary = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        summary["n_turns"] += part["n_turns"]
        summary["loss_chars"] += len(part["loss"])
        summary["formatted_chars"] += part["formatted_chars"]
    return {
        **summary,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _escape(text: Column | str, replacements: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, search: F.replace(acc, F.lit(search), F.lit(replacements[search])),
        replacements,
        text,
    )


def _unescape(text: Column) -> Column:
    return _escape(
        text, {escaped: raw for raw, escaped in reversed(_ROLE_ESCAPES.items())}
    )
