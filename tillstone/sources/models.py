"""Language model interfaces, an HTTP client for hosted models, and offline stubs."""

import hashlib
import json
import logging
import os
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillstone.business import CHART_SECTION, REPORT_CHARTS

log = logging.getLogger(__name__)

MODEL_CONF_PREFIX = "spark.tillstone.model."
STUB_MODEL_NAME = "stand-in"
DEFAULT_SYSTEM_PROMPT = "You are a helpful assistant. Be concise."

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = frozenset({408, 429, *range(500, 600)})


class Tool(NamedTuple):
    """A function that takes JSON arguments, with the description and parameter schema sent to the model."""

    run: Callable[[str | None], object]
    description: str = ""
    parameters: Mapping[str, object] = {"type": "object"}


class ToolCall(NamedTuple):
    call_id: str | None
    name: str | None
    arguments: str | None


class Message(NamedTuple):
    """A chat message whose role is 'system', 'user', 'assistant' or, for a tool call result, 'tool'."""

    role: str
    text: str | None
    tool_calls: Sequence[ToolCall] = ()
    call_id: str | None = None


@dataclass(frozen=True)
class ChatRequest:
    """The message history and per-call options: a ``model`` override, ``tools`` and the full input ``row``."""

    messages: Sequence[Message]
    model: str | None = None
    tools: Mapping[str, Tool] = field(default_factory=dict)
    row: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class ChatResponse:
    """A model response: the text chunks as received, the cost if known, and any requested tool calls."""

    pieces: Iterable[str]
    cost_usd: float | None = None
    tool_calls: Sequence[ToolCall] = ()


class Model(ABC):
    """Base class for custom models. Instances are pickled and sent to the executors."""

    name: str

    # Concurrent and total calls per task. A failed task has to repeat all of its calls.
    calls_at_once = 1
    prompts_per_task = 200

    @abstractmethod
    def __call__(self, prompt: str | None, attempt: int) -> ChatResponse:
        """Generate a response to a prompt. ``attempt`` is 1-based; only ``ConnectionError`` triggers a retry."""


class ChatModel(Model):
    """Base class for multi-turn chat models. A plain prompt is preceded by ``system_prompt``, if set."""

    system_prompt: str | None = None

    def __call__(self, prompt: str | ChatRequest | None, attempt: int) -> ChatResponse:
        if isinstance(prompt, ChatRequest):
            return self.chat(prompt, attempt)
        system_messages = (
            [Message("system", self.system_prompt)] if self.system_prompt else []
        )
        return self.chat(
            ChatRequest([*system_messages, Message("user", _validate_prompt(prompt))]),
            attempt,
        )

    @abstractmethod
    def chat(self, request: ChatRequest, attempt: int) -> ChatResponse:
        """Generate the next assistant message."""


class ModelNotConfiguredError(RuntimeError):
    """Raised when the session configures neither a hosted model nor the stub."""


class EmptyPrompt(ValueError):
    """Raised when the prompt is null or blank."""


class PromptTooLong(ValueError):
    """Raised when the prompt exceeds the model's length limit."""


def _validate_prompt(prompt: str | None) -> str:
    if not prompt or not prompt.strip(" \t\n\x0b\f\r"):
        raise EmptyPrompt
    return prompt


@dataclass(frozen=True)
class HostedModel(ChatModel):
    """A client for an HTTP endpoint that implements the chat completions API.

    The API token is read on each call from the calling process's environment variable named by
    ``token_variable``, so it never appears in a serialized task, config, log or table.
    """

    name: str
    endpoint: str
    token_variable: str | None = None
    usd_per_token: float | None = None
    calls_at_once: int = 8
    timeout_seconds: float = 300.0
    system_prompt: str | None = None

    def chat(self, request: ChatRequest, attempt: int) -> ChatResponse:
        body = {
            "model": request.model or self.name,
            "messages": [_serialize_message(message) for message in request.messages],
        }
        for name, tool in request.tools.items():
            function = {
                "name": name,
                "description": tool.description,
                "parameters": tool.parameters,
            }
            body.setdefault("tools", []).append(
                {"type": "function", "function": function}
            )
        http_request = urllib.request.Request(
            self.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if self.token_variable:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                completion = json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in RETRYABLE_STATUS_CODES:
                raise ConnectionError(f"HTTP {error.code}") from error
            raise
        except OSError as error:
            raise ConnectionError(type(error).__name__) from error

        message = completion["choices"][0]["message"]
        content = message.get("content") or ""
        calls = message.get("tool_calls") or ()
        total_tokens = completion.get("usage", {}).get("total_tokens")
        return ChatResponse(
            pieces=(
                [content]
                if isinstance(content, str)
                else [part.get("text", "") for part in content]
            ),
            cost_usd=(
                None
                if None in (total_tokens, self.usd_per_token)
                else total_tokens * self.usd_per_token
            ),
            tool_calls=[
                ToolCall(call["id"], *map(call["function"].get, ("name", "arguments")))
                for call in calls
            ],
        )


def _serialize_message(message: Message) -> dict[str, object]:
    calls = [
        {
            "id": call.call_id,
            "type": "function",
            "function": {"name": call.name, "arguments": call.arguments},
        }
        for call in message.tool_calls
    ]
    optional_fields = {"tool_calls": calls, "tool_call_id": message.call_id}
    return {"role": message.role, "content": message.text} | {
        name: value for name, value in optional_fields.items() if value
    }


class StubAnalystModel(Model):
    """Offline stub that returns placeholder commentary in the real format, so reports can be built without a model."""

    name = STUB_MODEL_NAME
    prompts_per_task = 50_000

    def __call__(self, prompt: str | None, attempt: int) -> ChatResponse:
        summary = f"### Executive Summary\nNo model was asked. The prompt had {len(_validate_prompt(prompt))} characters.\n\n"
        captions = [
            f"**{chart.title}:** No comment is available offline.\n"
            for chart in REPORT_CHARTS
        ]
        return ChatResponse(
            [summary, f"### {CHART_SECTION}\n", *captions], cost_usd=0.0
        )


class StubBatchModel(Model):
    """Offline batch inference stub that simulates costs, a prompt length limit and transient first-attempt failures."""

    name = STUB_MODEL_NAME
    prompts_per_task = 50_000

    MAX_CHARACTERS = 4_000
    USD_PER_CHARACTER = 0.000003
    DROPPED_LENGTH_MULTIPLE = 7

    def __call__(self, prompt: str | None, attempt: int) -> ChatResponse:
        length = len(_validate_prompt(prompt))
        if length > self.MAX_CHARACTERS:
            raise PromptTooLong
        if attempt == 1 and length % self.DROPPED_LENGTH_MULTIPLE == 0:
            raise ConnectionError
        return ChatResponse(
            [f"read {length} characters"], length * self.USD_PER_CHARACTER
        )


class StubConversationModel(ChatModel):
    """Offline chat stub that returns a hash of the message history, so callers can verify the context sent."""

    name = STUB_MODEL_NAME
    prompts_per_task = 50_000

    def chat(self, request: ChatRequest, attempt: int) -> ChatResponse:
        if (
            len(_validate_prompt(request.messages[-1].text))
            > StubBatchModel.MAX_CHARACTERS
        ):
            raise PromptTooLong
        return ChatResponse(
            [
                hashlib.sha256(
                    "\n".join(message.text for message in request.messages).encode()
                ).hexdigest()
            ]
        )


class StubReplayModel(ChatModel):
    """Offline agent stub that replays the request's ``logged_replies``, one per turn, then returns empty responses."""

    name = STUB_MODEL_NAME
    prompts_per_task = 50_000

    def chat(self, request: ChatRequest, attempt: int) -> ChatResponse:
        turn = sum(message.role == "assistant" for message in request.messages)
        replies = request.row["logged_replies"] or ()
        blocks = [
            block
            for reply in replies[turn : turn + 1]
            for block in reply or ()
            if block
        ]
        tool_use_blocks = (
            block for block in blocks if block["block_type"] == "ToolUseBlock"
        )
        return ChatResponse(
            [
                block["text"] or ""
                for block in blocks
                if block["block_type"] == "TextBlock"
            ],
            tool_calls=[
                ToolCall(block["tool_use_id"], block["tool_name"], block["tool_input"])
                for block in tool_use_blocks
            ],
        )


def get_analyst_model(spark: SparkSession, rehearsal: bool = False) -> Model:
    """Return the model configured by the session's ``spark.tillstone.model.*`` settings.

    Without an endpoint, the stub is used only if it is configured by name or this is a dry run
    (``rehearsal``). This keeps placeholder output from being written to a persistent log by accident.
    """

    def get_model_conf(key: str) -> str | None:
        return spark.conf.get(MODEL_CONF_PREFIX + key, None)

    if not get_model_conf("endpoint"):
        if not rehearsal and get_model_conf("name") != STUB_MODEL_NAME:
            raise ModelNotConfiguredError(
                f"set {MODEL_CONF_PREFIX}endpoint, or {MODEL_CONF_PREFIX}name={STUB_MODEL_NAME} for placeholders"
            )
        log.warning(
            "%sendpoint is not set, so the offline stand-in writes the commentary",
            MODEL_CONF_PREFIX,
        )
        return StubAnalystModel()
    return HostedModel(
        name=spark.conf.get(MODEL_CONF_PREFIX + "name"),
        endpoint=get_model_conf("endpoint"),
        token_variable=get_model_conf("tokenVariable"),
        usd_per_token=(
            float(price) if (price := get_model_conf("usdPerToken")) else None
        ),
        calls_at_once=int(get_model_conf("callsAtOnce") or HostedModel.calls_at_once),
        system_prompt=get_model_conf("systemPrompt"),
    )
