"""Reconstruct chat threads from messages that quote each other, using only Spark SQL.

A line's quote level is its number of leading `>` markers, outside fenced code. The lines and sentences (passages) of
each level are normalised and hashed, and quoted passages are joined to the latest earlier message that wrote them.
This identifies a reply's parent even if the quote was trimmed or rewrapped. Matched quotes are then removed and each
conversation is sorted in reply order.

Conversations are first split by size. Short ones are shuffled once and threaded with window functions, without
materialization. Long ones are never collected into a single task: texts are parsed map-side, so matched quotes are
never shuffled or stored, ranks come from range-partitioned sorts, and reply order from pointer jumping. Both paths
produce the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.llm.batches import SANITIZED_TEXT
from cohortloom.llm.rows import numbered
from cohortloom.operators.joins import join_lookup
from cohortloom.session import releasing_shuffles
from cohortloom.sources.scratch import RollingCheckpoint, materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"r'^[ \t>]*'"
_ATTRIBUTION_PATTERN = r"r'(?i)\b(wrote|writes|said):\s*$'"
_SENTENCE_END_PATTERN = r"r'[.!?\n](?:(?<!\n)(?=\s)|(?<=\n)(?=[ \t>]*\n))'"
# The ASCII unit separator marks the end of a sentence in normalised text.
_SENTENCE_DELIMITER = r"\u001f"
# Match the retained characters along with the removed ones to avoid a new match attempt at every letter.
_NORMALIZE_PATTERN = rf"r'(\p{{L}}*[\p{{N}}\n{_SENTENCE_DELIMITER}]*)[^\p{{L}}\p{{N}}\n{_SENTENCE_DELIMITER}]*'"
_BEFORE_CODE_FENCE_PATTERN = r"r'\n(?=[ \t]*(```+[^`\n]*|~~~[^\n]*)(\n|\z))'"
_MESSAGE_KEY_COLUMNS = ("conv_id", "turn", "role", "digest")
# Size limits for threading a conversation in a single task, where each quote is compared with all earlier passages.
_SHORT_MESSAGES = 128
_MAX_SHORT_CONVERSATION_BYTES = 128 << 10
# Maximum number of messages whose passages share a window partition, regardless of conversation length.
_BLOCK_MESSAGES = 1 << 16


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and place each in its conversation's reply tree.

    `position` is the zero-based index in reply order (depth-first preorder): a message is followed by its first
    reply and that reply's subtree, then by its next reply. `reply_to` is the parent's position, and `depth` is
    the distance from the root message.

    A message's parent is the earlier message in its conversation that it quotes most, at the lowest
    `quote_level` with a match; ties go to the later message. A passage written by several earlier messages is
    attributed to the latest. A message with no matched quote has a null level and replies to the previous message.

    A quoted line is removed if an earlier message wrote that line, or every sentence it belongs to. An attribution
    line above it, such as "Ann wrote:", is also removed. Fenced code and all other lines starting with `>` are kept.

    Duplicate rows are dropped. Messages with the same turn are ordered by role and text hash, nulls first.
    Rows with a null `conv_id` form one conversation. Null text is treated as empty, and text is never
    truncated. Extra columns are ignored, and empty input produces an empty result.
    """
    texts = messages.selectExpr(
        "conv_id", "turn", "cast(role AS string) AS role", f"{SANITIZED_TEXT} AS text"
    )
    texts = texts.selectExpr(
        "*", "xxhash64(text) AS digest", "struct(conv_id) AS scope"
    )
    is_long = f"count(*) > {_SHORT_MESSAGES} OR sum(octet_length(text)) > {_MAX_SHORT_CONVERSATION_BYTES}"
    with releasing_shuffles(messages.sparkSession):
        long_conversations = materialize(
            texts.groupBy("scope")
            .agg(*aliased_exprs(is_long=is_long))
            .filter("is_long"),
            "long",
        )
    if long_conversations.isEmpty():
        return _thread_short_conversations(texts)
    short_threads = _thread_short_conversations(
        join_lookup(texts, long_conversations, "scope", "left_anti")
    )
    return short_threads.unionByName(
        _thread_long_conversations(
            join_lookup(texts, long_conversations, "scope", "left_semi")
        )
    )


def format_chats(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 128
) -> DataFrame:
    """Format the output of `thread_messages` as transcripts with `conv_id`, `part`, `messages` and `text`.

    `template` is filled with the role ("unknown" if null) and the text. Conversations with more than
    `part_messages` messages are split into multiple parts. `messages` lists each message's position, parent, turn
    and role, plus the `length` of its span in the text, which a trainer can use to mask roles.
    Extra columns are ignored, and empty input produces no transcripts.
    """
    rendered = (
        f"format_string({quote(template)}, coalesce(role, 'unknown'), text) AS rendered"
    )
    message = "struct(position, reply_to, quote_level, turn, role, length(rendered) AS length) AS message"
    return (
        threaded.select(
            "conv_id", "position", "reply_to", "quote_level", "turn", "role", "text"
        )
        .selectExpr("*", rendered, f"position DIV {part_messages} AS part")
        .groupBy("conv_id", "part")
        .agg(
            *aliased_exprs(
                gathered=f"sort_array(collect_list(struct({message}, rendered)))"
            )
        )
        .selectExpr(
            "conv_id",
            "part",
            "gathered.message AS messages",
            "array_join(gathered.rendered, '') AS text",
        )
    )


def _thread_short_conversations(texts: DataFrame) -> DataFrame:
    """Thread conversations of bounded size. All windows are partitioned by conversation and share one shuffle.

    A message's `path` lists its ancestors starting from the root, so sorting by path gives reply order.
    """
    turn_window = "PARTITION BY conv_id ORDER BY turn, role, digest"
    path_window = "PARTITION BY conv_id ORDER BY path"
    is_first = (
        f"rank() OVER ({turn_window}) = row_number() OVER ({turn_window}) AS is_first"
    )
    deduplicated = texts.selectExpr(
        "*", f"dense_rank() OVER ({turn_window}) - 1 AS id", is_first
    ).filter("is_first")
    unquoted_digests = "collect_list(filter(passages, own -> own.level = 0).digest)"
    earlier_digests = f"{unquoted_digests} OVER ({turn_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier"
    tree = _with_parent(
        _parse_messages(deduplicated, "id", "text AS whole").selectExpr(
            "*", earlier_digests
        )
    )

    # The root's null parent is not collected, so the parent of message n is at one-based index n.
    parents = f"collect_list(parent) OVER ({turn_window}) AS parents"
    prepend_parent = "(below, any) -> if(below[0] = 0, below, array_prepend(below, element_at(parents, below[0])))"
    tree = _with_columns(
        tree, parents, f"aggregate(parents, array(id), {prepend_parent}) AS path"
    )
    to_restore = tree.selectExpr(
        "* EXCEPT (text)", "text AS unquoted", "if(untraced IS NULL, '', whole) AS text"
    )
    return _with_restored_text(to_restore).select(
        "conv_id",
        *aliased_exprs(
            position=f"row_number() OVER ({path_window}) - 1L",
            reply_to=f"array_position(collect_list(id) OVER ({path_window}), parent) - 1",
            depth="size(path) - 1L",
        ),
        "quote_level",
        "turn",
        "role",
        *aliased_exprs(text="if(untraced IS NULL, unquoted, restored)"),
    )


def _with_parent(messages: DataFrame) -> DataFrame:
    """Add `parent`, `quote_level` and `untraced` by matching quoted passages against the digests in `earlier`."""
    source_id = "array_max(transform(earlier, (written, i) -> if(array_contains(written, own.digest), i, NULL)))"
    fields = ", ".join(
        f"own.{field} AS {field}"
        for field in ("level", "digest", "length", "is_sentence")
    )
    quoted_length = "aggregate(nearest, 0L, (total, own) -> total + if(own.original = writer, own.length, 0))"
    candidates = f"transform(array_distinct(nearest.original), writer -> struct({quoted_length} AS letters, writer AS writer))"
    unmatched = "filter(quoted, own -> own.original IS NULL)"
    return _with_columns(
        messages,
        f"transform(filter(passages, own -> own.level > 0), own -> struct({fields}, {source_id} AS original)) AS quoted",
        "array_min(filter(quoted, own -> own.original IS NOT NULL).level) AS quote_level",
        "filter(quoted, own -> own.original IS NOT NULL AND own.level = quote_level) AS nearest",
        f"coalesce(array_max({candidates}).writer, nullif(id, 0) - 1) AS parent",
        f"if(array_contains({unmatched}.is_sentence, true), {unmatched}.digest, NULL) AS untraced",
    )


def _thread_long_conversations(texts: DataFrame) -> DataFrame:
    """Thread conversations of any size in O(log n) passes, where n is the length of the longest conversation."""
    with releasing_shuffles(texts.sparkSession):
        parsed = materialize(
            _parse_messages(texts, "monotonically_increasing_id() AS source"),
            "messages",
        )
        tree = _build_reply_tree(parsed)
        positions = materialize(
            tree.drop("untraced").join(
                _compute_tree_positions(_build_euler_tour(tree)), "id"
            ),
            "placed",
        )
        restored = _restore_untraced_quotes(
            parsed,
            texts,
            tree.filter("size(untraced) > 0").select("source", "untraced"),
        )
    parent_positions = positions.selectExpr("id AS parent", "position AS reply_to")
    roots = positions.filter("parent IS NULL")
    replies = positions.join(parent_positions, "parent")
    threaded = restored.join(
        replies.unionByName(roots, allowMissingColumns=True), "source"
    )
    return threaded.select(
        "conv_id",
        "position",
        "reply_to",
        "depth",
        "quote_level",
        "turn",
        "role",
        "text",
    )


def _with_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add SQL column expressions in order, so each can reference the previous ones."""
    return reduce(lambda acc, column: acc.selectExpr("*", column), columns, df)


def _with_quote_runs(messages: DataFrame) -> DataFrame:
    """Add `lines`, each with its quote `level` and an attribution flag (`introduces`), and `runs`.

    A run is a sequence of consecutive lines with the same `level`. Its `letters` field holds the normalised text:
    letters, digits, line breaks and sentence delimiters, excluding attribution lines.
    """
    lf_text = r"'\n' || if(contains(text, '\r'), replace(replace(text, '\r\n', '\n'), '\r', '\n'), text)"
    parts = f"if(contains(text, '```') OR contains(text, '~~~'), split({lf_text}, {_BEFORE_CODE_FENCE_PATTERN}), array({lf_text}))"
    level = f"if(n % 2 = 1, 0, length(translate(regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0), ' \t', '')))"
    part_lines = (
        rf"transform(split(part, '\n'), line -> struct({level} AS level, line AS line))"
    )
    lines_with_level = (
        f"flatten(transform({parts}, (part, n) -> {part_lines})) AS levelled"
    )
    next_line = f"get(levelled, i + if({_is_blank('get(levelled, i + 1).line')}, 2, 1))"
    is_attribution = f"coalesce({next_line}.level, 0) > this.level AND this.line RLIKE {_ATTRIBUTION_PATTERN} AS introduces"
    lines = f"transform(levelled, (this, i) -> struct(this.level AS level, this.line AS line, {is_attribution})) AS lines"

    run_starts = "filter(sequence(0, size(lines)), i -> NOT (get(lines, i).level <=> get(lines, i - 1).level)) AS starts"
    run_lines = "transform(slice(lines, start + 1, starts[i + 1] - start), this -> if(this.introduces, '', this.line))"
    # Most of the characters to remove are spaces, and `replace` strips them much faster than a regex.
    delimited = rf"replace(regexp_replace(lower(array_join({run_lines}, '\n')), {_SENTENCE_END_PATTERN}, '$0{_SENTENCE_DELIMITER}'), ' ')"
    normalized = f"regexp_replace({delimited}, {_NORMALIZE_PATTERN}, '$1') AS letters"
    build_run = f"(start, i) -> struct(lines[start].level AS level, {normalized})"
    runs = f"transform(slice(starts, 1, size(starts) - 1), {build_run}) AS runs"
    return _with_columns(messages, lines_with_level, lines, run_starts, runs)


def _is_blank(line: str) -> str:
    return rf"btrim({line}, ' \t>') = ''"


def _join_lines(lines: str) -> str:
    return rf"btrim(array_join({lines}.line, '\n'), ' \t\n')"


def _parse_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return each message's key, the given `columns`, its `text` with all quotes removed, and its `passages`.

    Passages are each run's sentences plus any lines that differ from them, with the `digest` and `length` of their
    normalised text. A quoted run with no letters or digits yields one empty sentence, which matches no message.
    """

    def hash_passages(passages: str, is_sentence: bool) -> str:
        fields = f"run.level AS level, xxhash64(own) AS digest, length(own) AS length, {is_sentence} AS is_sentence"
        return f"transform({passages}, own -> struct({fields}))"

    lines = rf"array_remove(split(replace(run.letters, '{_SENTENCE_DELIMITER}'), '\n'), '') AS lines"
    sentences = rf"array_distinct(array_remove(split(replace(run.letters, '\n'), '{_SENTENCE_DELIMITER}'), '')) AS sentences"
    split_runs = (
        f"transform(runs, run -> struct(run.level AS level, {lines}, {sentences}))"
    )
    sentence_passages = hash_passages(
        "if(run.level > 0 AND size(run.sentences) = 0, array(''), run.sentences)", True
    )
    line_passages = hash_passages("array_except(run.lines, run.sentences)", False)
    return _with_quote_runs(messages).selectExpr(
        *_MESSAGE_KEY_COLUMNS,
        *columns,
        f"{_join_lines('filter(lines, this -> this.level = 0 AND NOT this.introduces)')} AS text",
        f"flatten(transform({split_runs}, run -> concat({sentence_passages}, {line_passages}))) AS passages",
    )


def _restore_untraced_quotes(
    parsed: DataFrame, texts: DataFrame, untraced: DataFrame
) -> DataFrame:
    """Return the parsed messages with the quoted lines that contain `untraced` (unmatched) passages restored."""
    if untraced.isEmpty():
        return parsed
    join_key = f"struct({', '.join(_MESSAGE_KEY_COLUMNS)}) AS message"
    to_restore = parsed.join(untraced, "source").selectExpr(
        join_key, "source", "untraced"
    )
    reparsed = _with_restored_text(
        join_lookup(texts.selectExpr("*", join_key), to_restore, "message")
    )
    restored = reparsed.selectExpr(
        "source", "conv_id", "turn", "role", "restored AS text"
    )
    return (
        parsed.join(untraced, "source", "left_anti")
        .select(*restored.columns)
        .union(restored.distinct())
    )


def _with_restored_text(messages: DataFrame) -> DataFrame:
    """Add `restored`: the full `text` without the quoted lines that contain no `untraced` passage."""
    is_untraced = rf"array_contains(untraced, xxhash64(translate({{}}, '\n{_SENTENCE_DELIMITER}', '')))".format
    masked_sentence = rf"if({is_untraced('sentence')}, sentence, regexp_replace(sentence, r'[^\n]+', ''))"
    masked_lines = rf"split(array_join(transform(split(run.letters, '{_SENTENCE_DELIMITER}'), sentence -> {masked_sentence}), ''), '\n')"
    lines = rf"split(replace(run.letters, '{_SENTENCE_DELIMITER}'), '\n')"
    is_line_untraced = f"if(line = '', NULL, rest != '' AND {is_untraced('line')})"
    run_flags = f"transform(runs, run -> zip_with({lines}, {masked_lines}, (line, rest) -> run.level = 0 OR {is_line_untraced}))"
    # Keep a line with no letters or digits unless all other lines in its run are removed.
    filled_flags = "transform(array(coalesce(array_max(run), true)), usual -> transform(run, own -> coalesce(own, usual)))[0]"
    keep_mask = f"flatten(transform({run_flags}, run -> {filled_flags})) AS stays"
    is_skipped = f"get(lines, j).introduces OR {_is_blank('get(lines, j).line')}"
    quote_start = f"get(filter(sequence(i + 1, i + 8), j -> NOT ({is_skipped})), 0)"
    retained_lines = f"filter(lines, (this, i) -> coalesce(get(stays, if(this.introduces, {quote_start}, i)), true))"
    return _with_columns(
        _with_quote_runs(messages),
        keep_mask,
        f"{_join_lines(retained_lines)} AS restored",
    )


def _build_reply_tree(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and assign `id` in turn order, along with `source`, `parent`, `quote_level` and `untraced`."""
    ordered = numbered(
        parsed.groupBy(*_MESSAGE_KEY_COLUMNS).agg(*aliased_exprs(source="min(source)")),
        "id",
        *_MESSAGE_KEY_COLUMNS,
    )
    quoted = _resolve_quoted_messages(
        parsed.select("source", "passages"), ordered.select("conv_id", "source", "id")
    )
    previous = ordered.selectExpr("id + 1 AS id", "struct(conv_id) AS previous_scope")
    joined = ordered.join(previous, "id", "left").join(quoted, "id", "left")
    parent = "coalesce(original, if(previous_scope = struct(conv_id), id - 1, NULL)) AS parent"
    return materialize(
        joined.selectExpr("id", "source", parent, "quote_level", "untraced"), "replies"
    )


def _resolve_quoted_messages(parsed: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return the parent (`original`) and `quote_level` for each `id` with quotes; both are null if no quote matches.

    If any quoted sentence is unmatched, `untraced` lists the digests of all the message's unmatched passages.
    """
    source_stats = (
        _with_quote_sources(parsed, ordered)
        .groupBy("id", "level", "original")
        .agg(
            *aliased_exprs(quoted="sum(length)", has_sentence="any(is_sentence)"),
            *aliased_exprs(
                digests="collect_list(if(original IS NULL, hash.digest, NULL))"
            ),
        )
    )
    return source_stats.groupBy("id").agg(
        *aliased_exprs(
            quote_level="min(if(original IS NULL, NULL, level))",
            original="max_by(original, struct(original IS NOT NULL, -level, quoted, original))",
            untraced="if(any(original IS NULL AND has_sentence), flatten(collect_list(digests)), NULL)",
        )
    )


def _with_quote_sources(parsed: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return each quoted passage with its `original`: the latest earlier message in the conversation that wrote it."""

    def explode_passages(messages: DataFrame) -> DataFrame:
        passages = parsed.join(messages, "source").selectExpr(
            "conv_id", "id", "block", "inline(passages)"
        )
        derived_columns = (
            "struct(conv_id, digest) AS hash",
            "if(level = 0, id, NULL) AS writer",
        )
        return passages.selectExpr("* EXCEPT (conv_id, digest)", *derived_columns)

    def latest_source_expr(partition_by: str, order_by: str) -> str:
        window_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max(writer) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {window_frame})"

    with_blocks = ordered.selectExpr(
        "*", f"id DIV {_BLOCK_MESSAGES} AS block", "struct(conv_id) AS scope"
    )
    quoted = (
        explode_passages(with_blocks)
        .selectExpr("*", f"{latest_source_expr('hash, block', 'id')} AS near")
        .filter("level > 0")
    )
    block_spans = with_blocks.groupBy("scope").agg(
        *aliased_exprs(is_divided="min(block) < max(block)")
    )
    multi_block_passages = explode_passages(
        join_lookup(with_blocks, block_spans.filter("is_divided"), "scope", "left_semi")
    )
    block_sources = multi_block_passages.groupBy("hash", "block").agg(
        *aliased_exprs(writer="max(writer)")
    )
    prior_sources = block_sources.selectExpr(
        "hash", "block", f"{latest_source_expr('hash', 'block')} AS far"
    ).filter("far IS NOT NULL")
    return join_lookup(quoted, prior_sources, ["hash", "block"], "left").selectExpr(
        "*", "coalesce(near, far) AS original"
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each conversation's Euler tour, which enters a message, visits its replies in order, then exits it.

    `step` is `2 * id` on entry and `2 * id + 1` on exit. Each step points to the `previous` one
    and holds its increments to `position` and `depth`.
    """
    replies = numbered(
        tree.filter("parent IS NOT NULL").select("id", "parent"),
        "place",
        "parent",
        "id",
    )
    previous_siblings = replies.selectExpr(
        "parent", "place + 1 AS place", "id AS elder"
    )
    last_children = (
        replies.groupBy("parent")
        .agg(*aliased_exprs(youngest="max(id)"))
        .withColumnRenamed("parent", "id")
    )
    root_steps = tree.filter("parent IS NULL").selectExpr(
        "2 * id", "bigint(NULL)", "0L", "0L"
    )
    entry_steps = replies.join(previous_siblings, ["parent", "place"], "left")
    entry_steps = entry_steps.selectExpr(
        "2 * id", "coalesce(2 * elder + 1, 2 * parent)", "1L", "1L"
    )
    exit_steps = tree.join(last_children, "id", "left")
    exit_steps = exit_steps.selectExpr(
        "2 * id + 1", "coalesce(2 * youngest + 1, 2 * id)", "0L", "-1L"
    )
    return (
        root_steps.union(entry_steps)
        .union(exit_steps)
        .toDF("step", "previous", "position", "depth")
    )


def _compute_tree_positions(steps: DataFrame) -> DataFrame:
    """Return each message's `id`, `position` and `depth`, computed as Euler tour prefix sums up to its entry step.

    Pointer jumping doubles the range summed by each step on every pass. No two steps share a predecessor, so the
    joins have no hot key, and each step is only four numbers regardless of how often the conversation branches.
    """
    checkpoint = RollingCheckpoint(steps.sparkSession)
    while True:
        steps = checkpoint.pass_on(steps)
        entry_steps = steps.filter("step % 2 = 0")
        if entry_steps.filter("previous IS NOT NULL").isEmpty():
            return entry_steps.selectExpr("step DIV 2 AS id", "position", "depth")
        jumped = steps.join(
            steps.toDF("previous", "further", "passed", "descended"), "previous"
        ).selectExpr(
            "step",
            "further AS previous",
            "position + passed AS position",
            "depth + descended AS depth",
        )
        steps = steps.filter("previous IS NULL").union(jumped)
