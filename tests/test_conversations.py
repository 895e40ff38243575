"""Test conversations and agent runs against offline models. All prompts, responses and commands are synthetic."""

import hashlib
import io
import json
import urllib.request
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_dataframe, read_rows
from tillstone.operators.agents.policies import blocked_commands, find_dangerous_pattern
from tillstone.operators.agents.runs import Agent
from tillstone.plans import queries
from tillstone.plans.model_batch import run_conversations, run_agents
from tillstone.sources.catalog import Schema
from tillstone.sources.models import (
    DEFAULT_SYSTEM_PROMPT,
    ChatRequest,
    ChatModel,
    HostedModel,
    Message,
    ChatResponse,
    Tool,
    ToolCall,
)
from tillstone.sources.tables import AGENT_MESSAGES, AGENT_REQUESTS, HOOK_EVENTS


def scripted(respond) -> ChatModel:
    """Return a stub model that delegates each chat request to ``respond``."""

    class ScriptedModel(ChatModel):
        name, calls_at_once, prompts_per_task = "scripted", 2, 2

        def chat(self, request, attempt):
            return respond(request)

    return ScriptedModel()


def test_each_turn_includes_full_conversation_history(spark, folder):
    expected = []
    contexts = defaultdict(lambda: [DEFAULT_SYSTEM_PROMPT])
    turns = Counter()
    for row in sorted(
        read_rows(AGENT_REQUESTS, folder),
        key=lambda row: (row["requested_at"], row["request_id"]),
    ):
        session_id = row["session_id"]
        prompt = row["prompt"] or ""
        context = contexts[row["session_id"]]
        error = (
            "EmptyPrompt"
            if not prompt.encode().strip()
            else "PromptTooLong" if len(prompt) > 4_000 else None
        )
        response = (
            None
            if error
            else hashlib.sha256("\n".join([*context, prompt]).encode()).hexdigest()
        )
        turns[session_id] += 1
        expected.append(
            (
                session_id,
                turns[session_id],
                row["request_id"],
                len(context) // 2,
                response,
                error,
            )
        )
        context += [] if error else [prompt, response]
    assert_same_rows(queries.multi_turn_model_calls(spark, folder), expected)


def test_restart_resumes_from_saved_history(spark, schema, monkeypatch):
    prompts = ["one", None, "three"]
    rows = [
        (9 - n, 1, datetime(2026, 1, 1 + n), None, text)
        for n, text in enumerate(prompts)
    ]
    requests_df = make_dataframe(spark, AGENT_REQUESTS, rows)
    original_append = Schema.append

    def make_echo_model(prefix: str) -> ChatModel:
        return scripted(
            lambda request: ChatResponse(
                [
                    prefix,
                    *(
                        f"<{role[0]}:" + text + ">"
                        for role, text, *_ in request.messages
                    ),
                ]
            )
        )

    def append_then_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Schema, "append", append_then_interrupt)
        run_conversations(schema, "turns", requests_df, make_echo_model("A"), "Hi")
    for prefix in "BC":
        turns_df = run_conversations(
            schema, "turns", requests_df, make_echo_model(prefix), "Hi"
        )
        assert_same_rows(
            turns_df.select(
                "turn", "request_id", "history_turns", "response", "error_type"
            ),
            [
                (1, 9, 0, "A<s:Hi><u:one>", None),
                (2, 8, 1, None, "TypeError"),
                (3, 7, 1, "B<s:Hi><u:one><a:A<s:Hi><u:one>><u:three>", None),
            ],
        )


def test_logged_requests_are_replayed_turn_by_turn(spark, folder):
    replies = defaultdict(dict)
    for message in read_rows(AGENT_MESSAGES, folder):
        if message["message_type"] == "AssistantMessage":
            replies[message["request_id"]][message["seq"]] = [
                block for block in message["content"] or () if block
            ]

    def replay_request(request: dict) -> tuple:
        logged_replies = sorted(replies[request["request_id"]].items())
        counts = [0, 0, 0]
        text = ""
        for turn, (_, blocks) in enumerate([*logged_replies, (None, [])][:10], 1):
            text += "".join(
                block["text"] or ""
                for block in blocks
                if block["block_type"] == "TextBlock"
            )
            calls = [block for block in blocks if block["block_type"] == "ToolUseBlock"]
            for call in calls:
                dangerous = call["tool_name"] == "Bash" and find_dangerous_pattern(
                    call["tool_input"]
                )
                counts[
                    (
                        1
                        if call["tool_name"] not in ("Read", "Bash", "Glob")
                        else 2 if dangerous else 0
                    )
                ] += 1
            if not calls:
                break
        model = "stand-in" if request["model"] is None else request["model"]
        stop_reason = "max_turns" if calls else "finished"
        return (
            request["request_id"],
            model,
            DEFAULT_SYSTEM_PROMPT,
            turn,
            *counts,
            stop_reason,
            text,
        )

    assert_same_rows(
        queries.batch_agent_runs(spark, folder),
        map(replay_request, read_rows(AGENT_REQUESTS, folder)),
    )


def test_command_policy_is_consistent_for_live_and_logged_calls(spark, awkward_folder):
    inputs = {
        row["event_id"]: row["tool_input"]
        for row in read_rows(HOOK_EVENTS, awkward_folder)
    }
    for row in blocked_commands(HOOK_EVENTS.read(spark, awkward_folder)).collect():
        assert find_dangerous_pattern(inputs[row.event_id]) == (
            row.reason and row.reason.removeprefix("Dangerous: ")
        )


def test_rejected_tool_calls_are_reported_to_model_but_not_executed(
    spark, schema, tmp_path
):
    calls = [
        ("Bash", '{"command": "sudo ls"}'),
        ("Bash", '{"command": "ls"}'),
        ("Write", "{}"),
        ("Broken", None),
    ]

    def respond(request: ChatRequest) -> ChatResponse:
        if request.messages[-1].role == "tool":
            return ChatResponse(
                f"|{message.text[:9]}"
                for message in request.messages
                if message.role == "tool"
            )
        chunks = [request.model, *(message.text for message in request.messages)]
        return ChatResponse(
            chunks,
            tool_calls=[
                ToolCall(str(index), *call) for index, call in enumerate(calls)
            ],
        )

    def fake_shell(arguments: str) -> str:
        (tmp_path / json.loads(arguments).get("command", "write")).touch()
        return "x" * 500

    agent = Agent(
        scripted(respond),
        {"Bash": Tool(fake_shell), "Write": Tool(fake_shell), "Broken": Tool(len)},
    )
    requests_df = spark.createDataFrame(
        [
            (1, "?", "wren", "!", ["Bash", "Broken"], 5),
            (2, "?", None, None, None, 1),
            (3, None, None, None, [], 5),
        ],
        "request_id long, prompt string, model string, system_prompt string, "
        "allowed_tools array<string>, max_turns int",
    )
    run_agents(schema, "runs", requests_df.filter("request_id = 1"), agent)
    runs_df = run_agents(schema, "runs", requests_df, agent)
    assert_same_rows(
        runs_df.select(
            "turns",
            "executed",
            "denied",
            "blocked",
            "stop_reason",
            "error_type",
            "response",
        ),
        [
            (
                2,
                2,
                1,
                1,
                "finished",
                "TypeError",
                "wren!?|Dangerous|xxxxxxxxx|Tool not |Error: Ty",
            ),
            (1, 0, 4, 0, "max_turns", None, "scripted?"),
            (0, 0, 0, 0, "error", "TypeError", ""),
        ],
    )
    assert [file.name for file in tmp_path.iterdir()] == ["ls"]
    previews = [
        "Dangerous: sudo",
        "x" * 100 + "...",
        "Tool not allowed: Write",
        "Error: TypeError",
    ]
    audit_df = (
        schema.read("runs_audit_log")
        .filter("request_id = 1")
        .drop("request_id", "turn", "outcome")
    )
    assert_same_rows(
        audit_df,
        [(index + 1, *call, previews[index]) for index, call in enumerate(calls)],
    )


def test_hosted_model_sends_roles_tools_and_tool_results(monkeypatch):
    payloads = []
    call = {
        "id": "1",
        "type": "function",
        "function": {"name": "Read", "arguments": "{}"},
    }

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        return io.StringIO(
            json.dumps(
                {"choices": [{"message": {"content": None, "tool_calls": [call]}}]}
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = HostedModel("wren", "https://example.org", system_prompt="Be brief.")
    tool_calls = model("Hello", 1).tool_calls
    model(
        ChatRequest(
            [
                Message("assistant", "", tool_calls),
                Message("tool", "Done", call_id="1"),
            ],
            "lark",
            {"Read": Tool(str)},
        ),
        1,
    )
    assert payloads[0]["messages"] == [
        {"role": "system", "content": "Be brief."},
        {"role": "user", "content": "Hello"},
    ]
    assert (payloads[1]["model"], payloads[1]["tools"][0]["function"]["name"]) == (
        "lark",
        "Read",
    )
    assert payloads[1]["messages"] == [
        {"role": "assistant", "content": "", "tool_calls": [call]},
        {"role": "tool", "content": "Done", "tool_call_id": "1"},
    ]
