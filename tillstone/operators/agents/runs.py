"""Run prompts through a tool-calling model, checking permissions before each tool call is executed."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.text import truncate_text
from tillstone.operators.agents.messages import IS_ASSISTANT
from tillstone.operators.agents.policies import find_dangerous_pattern
from tillstone.operators.agents.tools import AUDIT_PREVIEW_LENGTH
from tillstone.operators.insights.model_calls import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    ask,
    map_with_model,
)
from tillstone.sources.models import ChatRequest, ChatModel, Message, Tool, ToolCall

EXECUTED, DENIED, BLOCKED = OUTCOMES = ("executed", "denied", "blocked")

_RUN_SCHEMA = (
    "request_id bigint, model_used string, system_prompt string, turns int, stop_reason string, response string, "
    "error_type string, calls array<struct<turn int, tool string, tool_input string, outcome string, result string>>"
)


@dataclass(frozen=True)
class Agent:
    """A model and the tools that a request may allow it to call. Both are pickled and sent to the executors."""

    model: ChatModel
    tools: Mapping[str, Tool]
    retry: RetryPolicy = DEFAULT_RETRY_POLICY

    def run_all(self, requests: DataFrame) -> DataFrame:
        """Run each ``prompt`` with its row's ``model``, ``system_prompt``, ``allowed_tools`` and ``max_turns``.

        The stop reason is 'finished' for a reply with no tool calls, 'max_turns' after the last allowed
        turn's calls, or 'error' if the model fails. Tool failures are reported to the model and recorded
        in ``error_type``. A retried task repeats its runs, so tools should be idempotent.
        """
        runs = map_with_model(
            requests, "request_id", self._runs, self.model, _RUN_SCHEMA
        )
        counts = {
            name: F.expr(
                f"bigint(size(filter(calls, call -> call.outcome = '{name}')))"
            )
            for name in OUTCOMES
        }
        return runs.withColumns(counts)

    def _runs(self, requests: Sequence[dict]) -> Iterator[dict]:
        return map(self._run, requests)

    def _run(self, request: dict) -> dict:
        model_name = self.model.name if request["model"] is None else request["model"]
        system_prompt = request["system_prompt"]
        allowed_tools = {
            tool: self.tools[tool]
            for tool in request["allowed_tools"] or ()
            if tool in self.tools
        }
        messages = [
            *([Message("system", system_prompt)] if system_prompt else []),
            Message("user", request["prompt"]),
        ]
        run = {
            **request,
            "model_used": model_name,
            "turns": 0,
            "stop_reason": "max_turns",
            "response": "",
            "calls": [],
        }

        for turn in range(1, (request["max_turns"] or 0) + 1):
            answer = ask(
                self.model,
                ChatRequest(list(messages), model_name, allowed_tools, request),
                self.retry,
            )
            if answer.error_type:
                return {**run, "stop_reason": "error", "error_type": answer.error_type}
            run.update(turns=turn, response=run["response"] + answer.response)
            if not answer.tool_calls:
                return {**run, "stop_reason": "finished"}
            messages.append(Message("assistant", answer.response, answer.tool_calls))
            for call in answer.tool_calls:
                try:
                    outcome, result = _execute_if_allowed(call, allowed_tools)
                except Exception as error:
                    run["error_type"] = type(error).__name__
                    outcome, result = EXECUTED, f"Error: {run['error_type']}"
                messages.append(Message("tool", result, call_id=call.call_id))
                # Keep one character beyond the preview length so that truncation can be detected.
                run["calls"].append(
                    (
                        turn,
                        call.name,
                        call.arguments,
                        outcome,
                        result[: AUDIT_PREVIEW_LENGTH + 1],
                    )
                )
        return run


def with_logged_replies(
    requests: DataFrame, messages: DataFrame, count: int
) -> DataFrame:
    """Add the content of each request's first ``count`` assistant messages as ``logged_replies``, for replay."""
    replies = (
        messages.filter(IS_ASSISTANT)
        .select("request_id", "seq", "content")
        .dropDuplicates(["request_id", "seq"])
    )
    numbered = replies.withColumn(
        "turn", F.row_number().over(Window.partitionBy("request_id").orderBy("seq"))
    )
    sorted_replies = F.expr(
        "sort_array(collect_list(struct(turn, content))).content AS logged_replies"
    )
    return requests.join(
        numbered.filter(F.col("turn") <= count)
        .groupBy("request_id")
        .agg(sorted_replies),
        "request_id",
        "left",
    )


def build_audit_log(runs: DataFrame) -> DataFrame:
    """Return one row per call with its position, tool, input, outcome and a preview of the result sent to the model."""
    calls = runs.select("request_id", F.posexplode("calls").alias("index", "call"))
    result_preview = truncate_text("call.result", AUDIT_PREVIEW_LENGTH).alias(
        "result_preview"
    )
    return calls.select(
        "request_id", F.expr("index + 1 AS position"), "call.*", result_preview
    ).drop("result")


def _execute_if_allowed(
    call: ToolCall, allowed_tools: Mapping[str, Tool]
) -> tuple[str, str]:
    if call.name not in allowed_tools:
        return DENIED, f"Tool not allowed: {call.name}"
    if call.name == "Bash" and (pattern := find_dangerous_pattern(call.arguments)):
        return BLOCKED, f"Dangerous: {pattern}"
    return EXECUTED, str(allowed_tools[call.name].run(call.arguments))
