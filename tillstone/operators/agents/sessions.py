"""Session turns, transcripts and costs. A session's turns are its requests in chronological order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.text import trim_ascii
from tillstone.operators.agents.messages import answers, get_latest_results
from tillstone.operators.ordering import (
    concat_in_order,
    next_row,
    position,
    with_window_measures,
)

TURN_ORDER = ("requested_at", "request_id")
TURNS_PER_PAGE = 20


def session_turns(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each prompt with its turn number, response (null if there is no assistant message) and next prompt."""
    prompts = requests.select("session_id", *TURN_ORDER, "prompt")
    turns = with_window_measures(
        prompts,
        TURN_ORDER,
        by=["session_id"],
        turn=position(),
        following=next_row("prompt"),
    )
    return turns.join(answers(messages), "request_id", "left").selectExpr(
        "session_id",
        "int(turn) AS turn",
        "request_id",
        "prompt AS question",
        "text AS response",
        "following.prompt AS follow_up",
    )


def _filter_nonblank_prompts(requests: DataFrame) -> DataFrame:
    return requests.select(
        "session_id", *TURN_ORDER, trim_ascii("prompt").alias("prompt")
    ).filter("prompt <> ''")


def _with_turn_transcript(prompts: DataFrame, messages: DataFrame) -> DataFrame:
    transcript = F.expr(r"concat('You: ', prompt, '\nAssistant: ', coalesce(text, ''))")
    return prompts.join(answers(messages), "request_id", "left").withColumn(
        "transcript", transcript
    )


def session_transcripts(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one transcript of 'You:' and 'Assistant:' lines per session, skipping blank prompts."""
    turns = _with_turn_transcript(_filter_nonblank_prompts(requests), messages)
    transcripts = concat_in_order(
        turns, "transcript", "\n", TURN_ORDER, by=["session_id"], like=requests
    )
    return transcripts.withColumnRenamed("pieces", "turns")


def session_transcript_pages(
    requests: DataFrame, messages: DataFrame, page_size: int = TURNS_PER_PAGE
) -> DataFrame:
    """Split transcripts into numbered pages of ``page_size`` turns. Joining them with newlines gives the full text.

    Spark limits a single value to 2 GB, so use this for arbitrarily long sessions.
    """
    numbered = with_window_measures(
        _filter_nonblank_prompts(requests),
        TURN_ORDER,
        by=["session_id"],
        like=requests,
        turn=position(),
    )
    return (
        _with_turn_transcript(numbered, messages)
        .groupBy("session_id", F.expr(f"(turn - 1) DIV {page_size} + 1 AS page"))
        .agg(
            F.count("*").alias("turns"),
            F.expr(
                r"concat_ws('\n', sort_array(collect_list(struct(turn, transcript))).transcript) AS transcript"
            ),
        )
    )


def session_costs(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate request counts, completions, cost, duration and errors per session."""
    results = get_latest_results(messages).withColumn("has_result", F.lit(True))
    return (
        requests.join(results, "request_id", "left")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("requests"),
            F.count("has_result").alias("completed"),
            F.zeroifnull(F.sum("total_cost_usd")).alias("total_cost_usd"),
            F.zeroifnull(F.sum("duration_ms")).alias("total_duration_ms"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.expr("count_if(failure IS NOT NULL OR is_error) AS errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )
