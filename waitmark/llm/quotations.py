"""Reconstruct conversations from messages that quote one another, such as emails and forum posts.

Quoted passages are hashed and joined to the messages they first appeared in to infer each message's parent.
The replies are then ordered and rendered as chats with the quotes removed.
Only the DataFrame API is used. Hashes are shuffled instead of text until each message's position is known, and no
step collects a large thread into a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import whitespace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    format_string,
    get,
    inline,
    lag,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    split,
    stack,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waitmark.operators.order_statistics import range_partition_and_sort
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.sources.storage import materialize, scratch_scope

QUOTE_PREFIX_PATTERN = r"^[ \t>]*+"
LEADING_BLANK_LINES_PATTERN = r"\A(?:[ \t]*+\n)++"
REPEATED_BLANK_LINES_PATTERN = r"\n(?:[ \t]*+\n){2,}+"

# Matches any whitespace run except a single plain space, which avoids one replacement per word.
IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"

# Matches the end of an attribution line ("Ann wrote:") in English, German, French and Spanish.
ATTRIBUTION_PATTERN = r"(?:wrote|writes|schrieb[^:]{0,200}|a écrit|escribió) ?:$"

CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
PARTITION_SHIFT = 33

# Join key between a message's position and its text. `name` is a struct so that null IDs also match.
TEXT_JOIN_KEY = ["text_hash", "name"]

# Maximum size of a thread rendered in a single task, and the per-message overhead added to the text size.
THREAD_BYTES = 4 * 1024 * 1024
MESSAGE_BYTES = 256


def conversation_chats(
    spark: SparkSession, folder: str, *, part_messages: int = 256
) -> DataFrame:
    """Render each conversation in the folder's `conversations.parquet` as a chat, in reply order and without quotes.

    A turn that quotes no earlier turn is treated as a reply to the previous one, so null, blank, missing and duplicate
    turns never split a conversation. Every row is one message. Null turn numbers sort first.
    """
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select(
        "conv_id", "turn", "turn", "role", "text"
    )
    messages = turns.toDF("thread_id", "message_id", "sent_at", "role", "text")
    return build_chats(
        messages, in_order=True, part_messages=part_messages
    ).withColumnRenamed("thread_id", "conv_id")


def chats_from_messages(
    spark: SparkSession, folder: str, *, part_messages: int = 256
) -> DataFrame:
    """Render the conversations in the folder's `messages.parquet` as chats, in reply order and without quotes."""
    messages = spark.read.parquet(f"{folder}/messages.parquet")
    return build_chats(messages, part_messages=part_messages)


def build_chats(
    messages: DataFrame,
    *,
    in_order: bool = False,
    thread_bytes: int = THREAD_BYTES,
    **format_options,
) -> DataFrame:
    """Return the result of `link_replies` followed by `format_chats`, shuffling the text only once.

    Texts and positions are partitioned by thread, so a single task matches them and renders the chats. Threads larger
    than `thread_bytes` are distributed across tasks with a skew join instead. Both paths give the same result.
    """
    positions = _compute_thread_positions(messages, in_order)
    texts = _texts(messages)
    thread_sizes = positions.groupBy(col("thread_id").alias("long_thread")).agg(
        F.sum("bytes").alias("size")
    )
    large_threads = broadcast_if_small(
        materialize(thread_sizes.filter(col("size") > thread_bytes))
    )
    is_large = col("thread_id").eqNullSafe(col("long_thread"))
    small_thread_rows = (
        positions.unionByName(texts, allowMissingColumns=True)
        .join(large_threads, is_large, "left_anti")
        .repartition("thread_id")
        .withColumn(
            "text",
            F.first("text", ignorenulls=True).over(
                Window.partitionBy("thread_id", *TEXT_JOIN_KEY)
            ),
        )
        .filter(col("position").isNotNull())
    )
    chats = format_chats(_build_replies(small_thread_rows), **format_options)
    if large_threads.isEmpty():
        return chats
    large_thread_rows = _join_texts(
        *(df.join(large_threads, is_large, "left_semi") for df in (positions, texts))
    )
    return chats.union(
        format_chats(_build_replies(large_thread_rows), **format_options)
    )


def link_replies(messages: DataFrame, *, in_order: bool = False) -> DataFrame:
    """Infer each message's parent from its `thread_id`, `message_id`, `sent_at`, `role` and `text`.

    Lines, paragraphs and whole messages are compared within a thread, ignoring case, whitespace and line
    wrapping. A passage's source is the first message that contains it unquoted. The parent is the earlier
    source matched at the shallowest quote level. Ties go to the source with the most quoted characters,
    weighting each passage inversely by the number of messages that wrote it, and then to the latest.
    A message with no matched quotes starts a new conversation or, with `in_order`, replies to the previous
    message in its thread.

    Returns `thread_id`, `message_id`, `role`, `reply_to`, the conversation's `root` message, the `depth` and
    depth-first `position` within the conversation, and `content`. The content is the text without matched
    quotes and without quotes that follow an attribution line such as "Ann wrote:". Other lines starting with
    `>` are kept. Null thread IDs form one thread, so a constant ID links a whole corpus. Null timestamps sort
    first, and ties are broken by ID, role and text hash. Null text is treated as empty. Duplicate rows remain
    separate messages, other columns are ignored, and empty input gives empty output. The input is read twice,
    so it must be deterministic.
    """
    return _build_replies(
        _join_texts(_compute_thread_positions(messages, in_order), _texts(messages))
    )


def _text_key_columns() -> list[Column]:
    return [
        xxhash64("text").alias("text_hash"),
        struct("thread_id", "message_id").alias("name"),
    ]


def _texts(messages: DataFrame) -> DataFrame:
    return messages.select("thread_id", *_text_key_columns(), "text")


def _join_texts(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto each position, handling skew from large threads and duplicate rows."""
    return skew_join(
        positions, texts.drop("thread_id").distinct(), TEXT_JOIN_KEY, salt="node"
    )


def _compute_thread_positions(messages: DataFrame, in_order: bool) -> DataFrame:
    """Return the rows of `link_replies` with the text join key, `bytes` and `found_lines` instead of `content`."""
    size = (zeroifnull(octet_length("text")) + MESSAGE_BYTES).alias("bytes")
    header_cols = ["thread_id", "sent_at", "message_id", "role"]
    passthrough_cols = ["node", "thread_id", "role", *TEXT_JOIN_KEY, "bytes"]
    with scratch_scope() as scope:
        parsed = _parse_messages(messages.select(*header_cols, "text"), col("text"))
        hashed = materialize(
            parsed.select(*header_cols, *_text_key_columns(), size, "passages")
        )
        ordered = range_partition_and_sort(hashed, [*header_cols, "text_hash"])
        scope.free(hashed)
        nodes = ordered.withColumnRenamed("number", "node")
        linked = nodes.select(*passthrough_cols, "message_id").join(
            _find_quoted_parents(nodes), "node", "left"
        )
        if in_order:
            linked = linked.join(_find_predecessors(nodes), "node", "left")
            linked = linked.withColumn("best", coalesce("best", "before"))
        parent_cols = col("best.node").alias("parent"), col("best.message_id").alias(
            "reply_to"
        )
        forest = materialize(
            linked.select(*passthrough_cols, "message_id", "found_lines", *parent_cols)
        )
        scope.free(ordered)
        return scope.keep(
            materialize(forest.drop("parent").join(depth_first_order(forest), "node"))
        )


def _build_replies(positioned: DataFrame) -> DataFrame:
    """Build the `link_replies` output from positions joined with texts. Texts without `>` skip parsing."""
    text = col("text")
    unquoted = _strip_quoted_lines(col("body"), coalesce("found_lines", array()))
    reply_text = rtrim(
        when(text.contains(">"), unquoted).otherwise(_normalize_line_endings(text)),
        lit(whitespace),
    )
    content = regexp_replace(
        regexp_replace(reply_text, LEADING_BLANK_LINES_PATTERN, ""),
        REPEATED_BLANK_LINES_PATTERN,
        "\n\n",
    )
    return _parse_messages(positioned, when(text.contains(">"), text)).select(
        "thread_id",
        "message_id",
        "role",
        "reply_to",
        "root",
        "depth",
        "position",
        content.alias("content"),
    )


def _find_quoted_parents(nodes: DataFrame) -> DataFrame:
    """Return each `node` that quotes an earlier one, with its `best` parent candidate and matched line indices."""
    # Aggregate to one source row per hash, so the join does not fan out however many messages share a passage.
    passages = nodes.select("node", "message_id", inline("passages"))
    sources = (
        passages.filter(col("level") == 0)
        .groupBy("hash")
        .agg(
            F.min(struct("node", "message_id")).alias("original"),
            count("*").alias("writers"),
        )
    )
    matched_lines = flatten(collect_list("lines"))
    return (
        skew_join(passages.filter(col("level") > 0), sources, "hash", salt="node")
        .filter(col("original.node") < col("node"))
        .groupBy("node", "level", "original")
        .agg(
            F.sum(floor(1000.0 * col("size") / col("writers"))).alias("evidence"),
            matched_lines.alias("lines"),
        )
        .groupBy("node")
        .agg(
            F.max(struct(-col("level"), "evidence", "original"))["original"],
            matched_lines,
        )
        .toDF("node", "best", "found_lines")
    )


def _find_predecessors(nodes: DataFrame) -> DataFrame:
    """Pair each `node` after a thread's first with the message `before` it, without sorting the thread in one task."""
    message = struct("node", "message_id")
    ranges = nodes.groupBy("thread_id", "range_id").agg(
        F.min("node").alias("node"), F.max(message).alias("last")
    )
    within_range = nodes.select(
        "node",
        lag(message).over(Window.partitionBy("thread_id", "range_id").orderBy("node")),
    )
    across_ranges = ranges.select(
        "node", lag("last").over(Window.partitionBy("thread_id").orderBy("range_id"))
    )
    return within_range.union(across_ranges).toDF("node", "before").dropna()


def _strip_quoted_lines(body: Column, matched_lines: Column) -> Column:
    """Rebuild the text of a `_parse_messages` body without matched quoted lines or adjacent empty quoted lines."""
    adjacent = flatten(transform(matched_lines, lambda i: array(i - 1, i + 1)))
    dropped_indices = concat(
        array_intersect(body["quoted"], matched_lines),
        array_intersect(body["bare"], adjacent),
    )
    retained_indices = array_except(
        sequence(lit(0), F.size(body["lines"]) - 1), dropped_indices
    )
    return array_join(
        transform(retained_indices, lambda i: get(body["lines"], i)), "\n"
    )


def _normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF, and null to an empty string."""
    return replace(
        replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )


def format_chats(
    replies: DataFrame, *, turn: str = CHAT_TURN_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render the output of `link_replies` as chats, with each reply following its parent.

    Returns `thread_id`, `first_message_id`, a zero-based `part`, `n_messages`, `messages`, and the `text` built
    by formatting each role and content with the `turn` template. Conversations are split into parts of at most
    `part_messages` messages, which bounds row size without dropping data. A null role is rendered as `unknown`.
    """

    def format_turn(message: Column) -> Column:
        return format_string(
            turn, coalesce(message["role"], lit("unknown")), message["content"]
        )

    message = struct("position", "message_id", "reply_to", "depth", "role", "content")
    return (
        replies.groupBy(
            "thread_id", "root", floor(col("position") / part_messages).alias("part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "thread_id",
            col("root.message_id").alias("first_message_id"),
            "part",
            F.size("messages").alias("n_messages"),
            "messages",
            array_join(transform("messages", format_turn), "").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into a `body` struct and a `passages` array with each passage's quote `level`, `hash` and `size`.

    The body holds `lines` (null for attributed quotes), the indices of the remaining `quoted` lines, and the indices
    of the `bare` (empty) ones among those. If any quoted lines remain, each quoted passage is emitted a second time,
    with its `lines` and a size of zero.
    """

    def parse_line(raw: Column) -> Column:
        level = regexp_count(regexp_extract(raw, QUOTE_PREFIX_PATTERN, 0), lit(">"))
        normalized = trim(
            regexp_replace(
                lower(regexp_replace(raw, QUOTE_PREFIX_PATTERN, "")),
                IRREGULAR_WHITESPACE_PATTERN,
                " ",
            )
        )
        return struct(
            level.alias("level"), normalized.alias("normal"), raw.alias("raw")
        )

    def flag_attribution(line: Column, i: Column) -> Column:
        """Flag an attribution line and clear its normalized text to exclude it from all passages."""
        next_line = get(
            "written",
            when(get("written", i + 1)["normal"] == "", i + 2).otherwise(i + 1),
        )
        is_attribution = (
            (next_line["level"] > line["level"])
            & line["normal"].rlike(ATTRIBUTION_PATTERN)
        ).eqNullSafe(True)
        normalized = when(is_attribution, "").otherwise(line["normal"])
        return line.withField("normal", normalized).withField(
            "introduces", is_attribution
        )

    def find_line_indices(predicate: Callable[[Column, Column], Column]) -> Column:
        return array_compact(
            transform("lines", lambda line, i: when(predicate(line, i), i))
        )

    def find_quote_boundaries(offset: int) -> Column:
        return find_line_indices(
            lambda line, i: (line["level"] > 0)
            & (zeroifnull(get("lines", i + offset)["level"]) == 0)
        )

    def get_attributed_range(first: Column, last: Column) -> Column:
        """Return the line indices of a quote and its attribution line, or null if it has no attribution."""
        start = when(get("written", first - 1)["normal"] == "", first - 2).otherwise(
            first - 1
        )
        return when(get("lines", start)["introduces"], sequence(start, last))

    def find_paragraph_boundaries(offset: int) -> Column:
        """Return indices of non-blank lines whose neighbour at `offset` is missing, blank or at another quote level."""

        def get_boundary_index(line: Column, i: Column) -> Column:
            neighbour = get("lines", i + offset)
            same_paragraph = (neighbour["level"] == line["level"]) & (
                neighbour["normal"] != ""
            )
            return when((line["normal"] == "") | same_paragraph, None).otherwise(i)

        return array_compact(transform("lines", get_boundary_index))

    def build_passage(
        level: Column, normalized: Column, line_indices: Column
    ) -> Column:
        passage_hash = xxhash64("thread_id", normalized)
        size = length(normalized)
        return struct(
            level.alias("level"),
            passage_hash.alias("hash"),
            size.alias("size"),
            line_indices.alias("lines"),
        )

    def build_paragraph_passage(first: Column, last: Column) -> Column:
        unwrapped = array_join(
            F.slice("lines", first + 1, last - first + 1)["normal"], " "
        )
        return build_passage(
            col("lines")[first]["level"], unwrapped, sequence(first, last)
        )

    def build_message_passage(level: int) -> Column:
        """Build a passage from a message and its nested quotes, to distinguish otherwise identical replies."""
        included_lines = F.filter(
            "lines", lambda line: (line["level"] >= level) & (line["normal"] != "")
        )
        return build_passage(
            lit(level), array_join(included_lines["normal"], " "), col("quoted")
        )

    def pad_with_nulls(line_index: Column, i: Column) -> Column:
        """Return a retained line, preceded by one null for each line removed directly before it."""
        gap = line_index - coalesce(get("staying", i - 1), lit(-1)) - 1
        return array_append(
            array_repeat(lit(None).cast("string"), gap), get("lines", line_index)["raw"]
        )

    line_passages = transform(
        "lines", lambda line, i: build_passage(line["level"], line["normal"], array(i))
    )
    paragraph_passages = zip_with(
        find_paragraph_boundaries(-1),
        find_paragraph_boundaries(1),
        build_paragraph_passage,
    )
    message_passages = array(build_message_passage(0), build_message_passage(1))
    passages_without_lines = transform(
        "placed",
        lambda passage: passage.withField("lines", lit(None).cast("array<int>")),
    )
    distinct_passages = F.filter(
        "hashed", lambda passage, i: ~passage.eqNullSafe(get("hashed", i - 1))
    )
    quoted_passages = F.filter(
        "placed", lambda passage: (passage["level"] > 0) & (F.size("quoted") > 0)
    )
    passages = concat(
        distinct_passages,
        transform(quoted_passages, lambda passage: passage.withField("size", lit(0))),
    )

    attributed_indices = flatten(
        array_compact(
            zip_with(
                find_quote_boundaries(-1),
                find_quote_boundaries(1),
                get_attributed_range,
            )
        )
    )
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "introduced")
    body = struct(
        flatten(transform("staying", pad_with_nulls)).alias("lines"),
        "quoted",
        F.filter("quoted", lambda i: get("lines", i)["normal"] == "").alias("bare"),
    )
    return (
        messages.withColumn(
            "written", transform(split(_normalize_line_endings(text), "\n"), parse_line)
        )
        .withColumn("lines", transform("written", flag_attribution))
        .withColumn("introduced", attributed_indices)
        .withColumn(
            "quoted",
            array_except(
                find_line_indices(lambda line, _: line["level"] > 0), "introduced"
            ),
        )
        .withColumn(
            "placed",
            F.filter(
                concat(line_passages, paragraph_passages, message_passages),
                lambda passage: passage["size"] > 0,
            ),
        )
        .withColumns(
            {"hashed": sort_array(passages_without_lines), "staying": retained_indices}
        )
        .select(*messages.columns, body.alias("body"), passages.alias("passages"))
    )


def depth_first_order(forest: DataFrame) -> DataFrame:
    """Return each `node` with its tree's `root` and its zero-based `depth` and depth-first `position`.

    `forest` must have `node` (assigned by `monotonically_increasing_id`), a nullable `parent`, and
    `message_id`. Siblings are ordered by node ID.

    An Euler tour enters and exits each node once, forming a linked list in which every step has one
    predecessor. Pointer jumping ranks that list in O(log n) joins, and no join has a hot key, regardless
    of the tree's depth or width.
    """
    node = col("node")

    # Link siblings within each partition block, then across blocks, so no single task sorts all of a node's children.
    children = forest.filter(col("parent").isNotNull()).withColumn(
        "block", shiftright(node, PARTITION_SHIFT)
    )
    blocks = children.groupBy("parent", "block").agg(
        F.min(node).alias("node"), F.max(node).alias("last")
    )
    within_block = children.select(
        node,
        lag(node)
        .over(Window.partitionBy("parent", "block").orderBy(node))
        .alias("elder"),
    )
    across_blocks = blocks.select(
        node,
        lag("last").over(Window.partitionBy("parent").orderBy("block")).alias("elder"),
    )
    last_children = blocks.groupBy("parent").agg(F.max("last")).toDF("node", "youngest")

    # Step 2n enters node n and step 2n + 1 exits it. Each step points to its predecessor.
    enter_step = (
        2 * node,
        coalesce(2 * col("elder") + 1, 2 * col("parent")),
        lit(1),
        lit(0),
    )
    exit_step = (
        2 * node + 1,
        coalesce(2 * col("youngest") + 1, 2 * node),
        lit(0),
        lit(1),
    )
    steps = stack(lit(2), *(field.cast("long") for field in enter_step + exit_step))
    tour = (
        forest.join(within_block.union(across_blocks).dropna(), "node", "left")
        .join(last_children, "node", "left")
        .select(
            steps.alias("step", "back", "entered", "exited"),
            struct("node", "message_id").alias("root"),
        )
    )

    # Carry a finished step forward only while another step points to it. An unreferenced step is never referenced
    # again, so the extra iterations needed by deep trees add no cost for shallow ones.
    totals = (
        (col(counter) + col(f"behind.{counter}")).alias(counter)
        for counter in ("entered", "exited")
    )
    advanced_step = struct("step", "behind.back", *totals, "behind.root", "carried")
    carried_step = when(
        col("behind.back").isNull(), col("behind").withField("carried", lit(True))
    )
    with scratch_scope() as scope:
        iterations = [materialize(tour.withColumn("carried", lit(False)))]
        while not (
            unfinished := iterations[-1].filter(col("back").isNotNull())
        ).isEmpty():
            predecessors = iterations[-1].select(struct("*").alias("behind"))
            joined = unfinished.join(predecessors, col("back") == col("behind.step"))
            next_steps = joined.select(
                explode(array(advanced_step, carried_step)).alias("next")
            )
            iterations.append(
                materialize(next_steps.filter(col("next").isNotNull()).select("next.*"))
            )
        finished = reduce(DataFrame.union, iterations).filter(
            col("back").isNull() & ~col("carried")
        )
        ranked_entries = finished.filter(col("step") % 2 == 0)
        positions = ranked_entries.select(
            shiftright("step", 1).alias("node"),
            "root",
            (col("entered") - col("exited") - 1).alias("depth"),
            (col("entered") - 1).alias("position"),
        )
        return scope.keep(materialize(positions))
