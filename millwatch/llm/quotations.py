"""Reconstruct reply threads from quoted text, and format the conversations with quotes stripped.

Each message is split by nested ``>`` quote level into sentences, which are normalised and hashed. Joining quoted
sentences to unquoted ones on the hash produces the reply tree, which ``reply_trees`` then orders. No step needs to
load a whole conversation into one task.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millwatch.functions.measures import count_measure
from millwatch.llm.portions import Columns, map_chunks
from millwatch.llm.reply_trees import compute_reply_order
from millwatch.llm.staging import materialize
from millwatch.operators.timeline import Timeline

_QUOTE_PREFIX_PATTERN = re.compile(r" {0,3}(?:>[ \t]*)+")
_ATTRIBUTION_PATTERN = re.compile(
    r"(?:wrote|writes|schrieb.*|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n")
_WORD_PATTERN = re.compile(r"\w+")
_MAX_ATTRIBUTION_LENGTH = 200
_PARSED_SCHEMA = """conv_id long, turn long, role string, digest long, text string,
    passages array<struct<level int, passage long, letters int>>"""


class Message(NamedTuple):
    """A parsed message. ``passages`` holds each sentence's quote level, hash and length. Level 0 is unquoted text."""

    text: str
    passages: list[tuple[int, int, int]]


def link_replies(messages: DataFrame, block_messages: int = 4096) -> DataFrame:
    """Return each message's ``conv_id``, ``turn``, ``role``, quote-stripped ``text`` and position in the reply tree.

    A quoted sentence resolves to the first message in the conversation that contains it unquoted, provided that message
    is earlier. A message's parent is the one it quotes at the shallowest level, with ties going to the most quoted and
    then the latest. If no quote resolves, the parent is the previous message. Adds ``message`` (1-based number in turn
    order), ``reply_to``, ``quoted`` (all quoted message numbers), ``untraced`` (count of unresolved quoted sentences),
    ``depth`` and ``position`` (depth-first preorder).

    Identical rows are deduplicated. Rows with the same turn are ordered by role and hash, nulls first. Null texts are
    treated as empty, texts are never truncated, and rows with a null ``conv_id`` are dropped. Other columns are
    ignored, and empty input produces an empty result. ``block_messages`` bounds task memory and does not affect the
    result.
    """
    typed = messages.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    parsed = materialize(
        map_chunks(
            typed.distinct().withColumn("digest", xxhash64("text")),
            _parse_chunk,
            _PARSED_SCHEMA,
        )
    )
    numbered = materialize(
        Timeline.of(parsed, ["conv_id"], ["turn", "role", "digest"])
        .with_running(message=count_measure())
        .rows
    )

    join_keys = ["conv_id", "message"]
    resolved = numbered.select(*join_keys).join(
        _resolve_quote_sources(numbered), join_keys, "left"
    )
    link_columns = {
        "reply_to": coalesce("reply_to", nullif(col("message") - 1, lit(0))),
        "quoted": coalesce("quoted", array()),
        "untraced": coalesce("untraced", lit(0)),
    }
    reply_links = materialize(resolved.withColumns(link_columns))
    reply_tree = reply_links.join(
        compute_reply_order(reply_links, block_messages), join_keys
    )
    return numbered.select(*join_keys, "turn", "role", "text").join(
        reply_tree, join_keys
    )


def build_transcripts(
    linked_messages: DataFrame, page_messages: int = 200
) -> DataFrame:
    """Format ``link_replies`` output as chat transcripts: role/content ``messages`` per ``conv_id`` and ``page``."""
    page = floor(col("position") / page_messages).alias("page")
    sorted_messages = sort_array(
        collect_list(struct("position", "role", col("text").alias("content")))
    )
    messages = transform(
        sorted_messages, lambda message: message.dropFields("position")
    )
    return linked_messages.groupBy("conv_id", page).agg(messages.alias("messages"))


def parse_message(text: str) -> Message:
    """Split a message by quote level and hash its sentences, ignoring case, punctuation and line breaks."""
    lines, passages = _parse_quote_levels(text), {}
    for level, block in groupby(lines, key=lambda line: line[0]):
        for sentence in _SENTENCE_END_PATTERN.split(
            "\n".join(line for _, line in block)
        ):
            if normalized := " ".join(
                _WORD_PATTERN.findall(
                    unicodedata.normalize("NFKC", sentence).casefold()
                )
            ):
                passages[
                    level,
                    xxhash.xxh3_64_intdigest(normalized.encode()) - 2**63,
                    len(normalized),
                ] = None
    unquoted = "\n".join(line for level, line in lines if level == 0)
    return Message(
        (
            unquoted
            if unquoted == text
            else re.sub(r"\n{3,}", "\n\n", unquoted).strip("\r\n")
        ),
        list(passages),
    )


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content.

    Attribution lines such as "Kim wrote:" before a quote are dropped. Fenced code is never treated as a quote.
    """
    lines = []
    in_code_block = False
    last_nonblank = None
    for line in text.split("\n"):
        in_code_block ^= line.lstrip().startswith("```") and line.count("```") == 1
        prefix = None if in_code_block else _QUOTE_PREFIX_PATTERN.match(line)
        level, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if content.strip():
            if (
                last_nonblank is not None
                and lines[last_nonblank][0] < level
                and _is_attribution(lines[last_nonblank][1])
            ):
                del lines[last_nonblank:]
            last_nonblank = len(lines)
        lines.append((level, content))
    return lines


def _is_attribution(line: str) -> bool:
    return len(line) <= _MAX_ATTRIBUTION_LENGTH and bool(
        _ATTRIBUTION_PATTERN.search(line)
    )


def _parse_chunk(chunk: pa.RecordBatch) -> Columns:
    texts, passages = zip(*map(parse_message, chunk["text"].to_pylist()))
    passthrough_columns = {
        name: chunk[name] for name in ("conv_id", "turn", "role", "digest")
    }
    return {**passthrough_columns, "text": list(texts), "passages": list(passages)}


def _resolve_quote_sources(messages: DataFrame) -> DataFrame:
    """Resolve quotes to source messages. A sentence has one source per conversation, so the join cannot fan out."""
    passages = messages.select("conv_id", "message", inline("passages"))
    unquoted_groups = passages.filter("level = 0").groupBy("conv_id", "passage")
    originals = materialize(unquoted_groups.agg(F.min("message").alias("original")))
    quotes = passages.filter("level > 0").join(
        originals, ["conv_id", "passage"], "left"
    )
    original = when(col("original") < col("message"), col("original")).alias("original")
    sources = quotes.groupBy("conv_id", "message", original).agg(
        F.min("level").alias("level"),
        F.sum("letters").alias("letters"),
        count("*").alias("sentences"),
    )
    parent_priority = when(
        col("original").isNotNull(), struct(-col("level"), "letters", "original")
    )
    return sources.groupBy("conv_id", "message").agg(
        F.max(parent_priority)["original"].alias("reply_to"),
        sort_array(collect_list("original")).alias("quoted"),
        F.sum(when(col("original").isNull(), col("sentences"))).alias("untraced"),
    )
