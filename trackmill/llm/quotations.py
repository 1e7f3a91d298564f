"""Reconstruct conversation threads from quoted replies, as found in email and forums.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.llm.tasks import materialize_compressed
from trackmill.operators.ranking import sort_and_number
from trackmill.operators.skew import salted_join
from trackmill.workspace import releasing_tables

# An attribution line such as "On Monday, Ann wrote:" directly above a quote is part of that quote.
# The lookahead checks the last character first, so most lines skip the search for the verb.
_ATTRIBUTION = (
    r"(?md)^(?=.*+(?<=[: \t]))"
    r".{0,200}\b(?:wrote|writes|said|schrieb|escribió|a écrit) ?:[ \t]*\n(?=\n?[ \t]*>)"
)
_QUOTED_LINE = r"(?md)^[ \t]*+>.*\n*+"
# Consecutive non-empty lines at the same quote level. Assumes spaces and tabs have been removed.
_PARAGRAPH = r"(?md)^(>*+).++(?:\n\1[^>\n].*+)*+"
_SENTENCE_ENDS = ".!?。！？"


def link_replies(
    messages: DataFrame,
    scope: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build threads by linking each message to the earlier message it quotes within the same `scope`.

    Quoted lines start with one `>` per nesting level. They are matched sentence by sentence,
    ignoring case, punctuation and line breaks. The shallowest level that is at least half matched
    determines the parent, so a reply to a missing message links to the message that one quoted.
    A message with no matching quotes starts a new thread.

    A level that matches an earlier message's entire unquoted text is attributed to that message.
    Ties are broken by a match on all deeper levels, then a match on the next level, then recency.
    For other levels, each sentence is attributed to the first message that contains it unquoted,
    and the most quoted message is selected, with ties broken by recency.

    Returns `scope`, `order` and `role`, plus `content` (the text with quotes removed), `message_id`,
    `reply_to`, `thread_id`, `depth` and `place`. `place` is the 1-based position in the thread, by
    depth and then `order`, so a reply always follows its parent. All other columns are dropped,
    regardless of name.

    Duplicate rows count as one message. Null text is treated as empty, and null scopes are grouped
    together. A null order sorts last, and messages with equal order never reply to each other. Long
    texts are never truncated, and empty input gives empty output.
    """
    renamed = messages.select(scope, order, role, text).toDF(
        "scope", "order", "role", "text"
    )
    body = F.replace(
        F.replace(F.coalesce("text", F.lit("")), F.lit("\r\n"), F.lit("\n")),
        F.lit("\r"),
        F.lit("\n"),
    )
    with_ids = renamed.withColumns(
        {
            "message_id": F.unhex(
                F.md5(
                    F.concat_ws(
                        ":", F.to_json(F.struct("scope", "order", "role")), "text"
                    )
                )
            ),
            "text": F.regexp_replace(body, _ATTRIBUTION, ""),
            "sent": F.struct(F.col("order").isNull().alias("unknown"), "order"),
        }
    )
    # Quotes make up most of a long thread, so reduce them to hashes before shuffling or materializing.
    content = F.btrim(F.regexp_replace("text", _QUOTED_LINE, ""), F.lit(" \t\n"))
    parsed = with_ids.withColumns(
        {"paragraphs": _parse_paragraphs(F.col("text")), "text": content}
    )
    deduplicated = materialize_compressed(parsed.distinct(), "messages")
    with releasing_tables():
        parents = materialize_compressed(
            _resolve_reply_targets(deduplicated), "parents"
        )
        threaded = (
            deduplicated.select("message_id", "sent")
            .join(parents, "message_id", "left")
            .join(_resolve_threads(parents), "message_id", "left")
            .withColumns(
                {
                    "thread_id": F.coalesce("thread_id", "message_id"),
                    "depth": F.zeroifnull("depth"),
                }
            )
        )
        ranked = sort_and_number(
            materialize_compressed(threaded, "threads"),
            ["depth", "sent", "message_id"],
            by=["thread_id"],
        )
        ranked = materialize_compressed(ranked.drop("sent"), "places", keep=True)
    link_columns = ("message_id", "reply_to", "thread_id", "depth", "place")
    linked = deduplicated.join(ranked, "message_id").withColumns(
        {name: F.lower(F.hex(name)) for name in link_columns[:3]}
    )
    return linked.select("scope", "order", "role", "text", *link_columns).toDF(
        scope, order, role, "content", *link_columns
    )


def format_conversations(
    linked: DataFrame,
    max_messages: int = 256,
    scope: str = "conv_id",
    order: str = "turn",
    role: str = "role",
) -> DataFrame:
    """Aggregate the output of `link_replies` into `messages` arrays in reply order, with rendered `chat` text.

    Threads longer than `max_messages` are split across rows, indexed by a 0-based `part`. In `chat`,
    null roles are rendered as `unknown`, and messages with no unquoted content are skipped.
    """
    message = F.struct(
        "place", order, role, "content", "message_id", "reply_to", "depth"
    )
    part = F.floor((F.col("place") - 1) / max_messages).alias("part")
    threads = linked.groupBy(scope, "thread_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )

    def format_turn(turn: Column) -> Column:
        return F.format_string(
            "<|im_start|>%s\n%s<|im_end|>\n",
            F.coalesce(turn[role], F.lit("unknown")),
            turn.content,
        )

    chat = F.array_join(
        F.transform(F.filter("messages", lambda turn: turn.content != ""), format_turn),
        "",
    )
    return threads.withColumns({"n_messages": F.size("messages"), "chat": chat})


def _parse_paragraphs(text: Column) -> Column:
    """Parse each paragraph into its quote `level` (0 if unquoted) and the hashes of its distinct `sentences`."""

    def hash_sentence(sentence: Column) -> Column:
        return F.struct(
            F.xxhash64(sentence).alias("passage"), F.length(sentence).alias("chars")
        )

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.length(F.regexp_extract(paragraph, "^>*", 0))
        normalised = F.regexp_replace(
            paragraph, rf"[^\p{{L}}\p{{N}}{_SENTENCE_ENDS}]+", ""
        )
        sentences = F.array_remove(
            F.array_distinct(F.split(normalised, f"[{_SENTENCE_ENDS}]")), ""
        )
        return F.struct(
            level.alias("level"),
            F.transform(sentences, hash_sentence).alias("sentences"),
        )

    compact_text = F.replace(F.replace(F.lower(text), F.lit(" ")), F.lit("\t"))
    return F.transform(
        F.regexp_extract_all(compact_text, F.lit(_PARAGRAPH), 0), parse_paragraph
    )


def _explode_sentences(messages: DataFrame) -> DataFrame:
    """Return one row per distinct sentence in each paragraph."""
    message_columns = ("scope", "message_id", "sent")
    paragraphs = messages.withColumn("scope", F.xxhash64("scope")).select(
        *message_columns, F.inline("paragraphs")
    )
    return paragraphs.select(*message_columns, "level", F.inline("sentences"))


def _resolve_reply_targets(messages: DataFrame) -> DataFrame:
    """Return `reply_to` for each message that has a parent."""
    full_matches = materialize_compressed(
        _find_latest_digest_sources(_compute_level_digests(messages)),
        "whole-quotations",
    )
    unresolved = messages.join(
        full_matches.filter("level = 1"), "message_id", "left_anti"
    )
    sentence_matches = _find_earliest_sentence_sources(
        _explode_sentences(unresolved).filter("level > 0"),
        _explode_sentences(messages).filter("level = 0"),
    )
    candidates = full_matches.withColumn("whole", F.lit(True)).unionByName(
        sentence_matches.withColumn("whole", F.lit(False))
    )
    priority = F.struct(-F.col("level"), "whole", "weight", "original")
    return candidates.groupBy("message_id").agg(
        F.max_by("original.message_id", priority).alias("reply_to")
    )


def _compute_level_digests(messages: DataFrame) -> DataFrame:
    """Compute a `digest` for each run of `span` complete quote levels starting at `level`.

    A reply can truncate its quote at any depth, so runs of every length are generated from level 0
    (the unquoted text). Each quoted level is hashed alone, with the next level, and with all deeper levels.
    """
    non_empty_paragraphs = F.filter(
        "paragraphs", lambda paragraph: F.size(paragraph.sentences) > 0
    )

    def hash_level(level: Column) -> Column:
        level_paragraphs = F.filter(
            "paragraphs", lambda paragraph: paragraph.level == level
        )
        return F.xxhash64(F.flatten(level_paragraphs.sentences))

    with_levels = messages.withColumn(
        "levels", F.array_sort(F.array_distinct(non_empty_paragraphs.level))
    )
    with_levels = with_levels.withColumn("hashes", F.transform("levels", hash_level))
    run_starts = with_levels.select(
        "scope",
        "message_id",
        "sent",
        "hashes",
        F.posexplode("levels").alias("start", "level"),
    )
    max_span = F.size("hashes") - F.col("start")
    min_span = F.lit(1)
    spans = F.when(F.col("level") == 0, F.sequence(min_span, max_span)).otherwise(
        F.array(min_span, F.least(F.lit(2), max_span), max_span)
    )
    runs = run_starts.withColumn("span", F.explode(F.array_distinct(spans)))
    digest = F.xxhash64("scope", F.slice("hashes", F.col("start") + 1, F.col("span")))
    return runs.select(digest.alias("digest"), "message_id", "sent", "level", "span")


def _find_latest_digest_sources(digests: DataFrame) -> DataFrame:
    """Match each run of quoted levels to the latest earlier source with the same digest, weighted by span.

    To handle skew, a frequent digest is range-partitioned by time, and the latest source from the
    preceding partitions is carried forward into each partition.
    """
    partitioned = materialize_compressed(
        digests.repartitionByRange("digest", "sent").withColumn(
            "part", F.spark_partition_id()
        ),
        "digests",
    )
    is_unquoted = F.col("level") == 0
    source = F.when(
        is_unquoted,
        F.struct("digest", F.struct("sent", "message_id").alias("original")),
    )
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    digest_window = Window.partitionBy("part", "digest").orderBy("sent", is_unquoted)
    carryover = partitioned.groupBy("part").agg(F.max(source).alias("last"))
    carryover = carryover.select(
        "part", F.max("last").over(preceding_partitions).alias("carried")
    )
    latest_in_partition = F.last(source, ignorenulls=True).over(
        digest_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("latest", latest_in_partition)
        .join(F.broadcast(carryover), "part")
        .withColumn("latest", F.coalesce("latest", "carried"))
        .filter("level > 0 AND latest.digest = digest")
        .select("message_id", "level", "latest.original", F.col("span").alias("weight"))
    )


def _find_earliest_sentence_sources(
    quoted: DataFrame, unquoted: DataFrame
) -> DataFrame:
    """Find the earliest sources for each level that is at least half matched. Common sentences are down-weighted."""
    join_keys = ["scope", "passage"]
    earliest_source = F.min(F.struct("sent", "message_id")).alias("original")
    sources = unquoted.groupBy(*join_keys).agg(
        earliest_source, F.count("*").alias("writers")
    )
    level_window = Window.partitionBy("message_id", "level")
    matched_chars = F.sum(F.when(F.col("original").isNotNull(), F.col("chars"))).over(
        level_window
    )
    # Integer sums do not depend on row order, which keeps ties deterministic across runs.
    weight = F.expr("sum(chars * 1000L div writers)")
    return (
        salted_join(quoted, sources, join_keys, "left")
        .withColumn(
            "original",
            F.when(F.col("original.sent") < F.col("sent"), F.col("original")),
        )
        .groupBy("message_id", "level", "original")
        .agg(F.sum("chars").alias("chars"), weight.alias("weight"))
        .withColumn(
            "mostly_found", 2 * matched_chars >= F.sum("chars").over(level_window)
        )
        .filter("mostly_found AND original IS NOT NULL")
        .select("message_id", "level", "original", "weight")
    )


def _resolve_threads(parents: DataFrame) -> DataFrame:
    """Compute each reply's `thread_id` and `depth` by pointer jumping, doubling the distance each iteration."""
    ancestors = parents.selectExpr(
        "message_id", "reply_to AS thread_id", "1L AS depth", "false AS arrived"
    )
    while not ancestors.filter("NOT arrived").isEmpty():
        ancestor_lookup = ancestors.selectExpr(
            "message_id AS thread_id", "struct(thread_id, depth, arrived) AS above"
        )
        updated = salted_join(
            ancestors.filter("NOT arrived"), ancestor_lookup, ["thread_id"], "left"
        ).selectExpr(
            "message_id",
            "coalesce(above.thread_id, thread_id) AS thread_id",
            "depth + zeroifnull(above.depth) AS depth",
            "coalesce(above.arrived, true) AS arrived",
        )
        ancestors = materialize_compressed(
            updated.union(ancestors.filter("arrived")), "ancestors"
        )
    return ancestors.drop("arrived")
