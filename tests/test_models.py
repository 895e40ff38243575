"""Test LLM calls without network access. Prompts, responses, the endpoint and the token are all fake."""

import io
import json
import urllib.error
import urllib.request

import pytest

from tests.support import assert_same_rows, make_dataframe, read_rows, run_sql
from tillstone.business import DEFAULT_PERIOD
from tillstone.operators.insights.model_calls import RetryPolicy, ask
from tillstone.operators.insights.prompts import SECTION_INSTRUCTIONS
from tillstone.operators.insights.queries import store_insight_prompts
from tillstone.plans import model_batch, queries
from tillstone.plans.insights import add_store_insights
from tillstone.session import overridden
from tillstone.sources.catalog import Schema
from tillstone.sources.models import (
    MODEL_CONF_PREFIX,
    Model,
    ModelNotConfiguredError,
    ChatResponse,
    StubAnalystModel,
    get_analyst_model,
)
from tillstone.sources.tables import AGENT_REQUESTS, INSIGHT_LOG, MEMBERS, SALES, STORES

NO_WAIT = RetryPolicy(attempts=3, wait_seconds=0)


def make_echo_model(prefix: str, refusing: str = "never"):
    """Return a custom model that echoes ``prefix`` plus the prompt, or raises if the prompt contains ``refusing``."""

    class EchoModel(Model):
        name, calls_at_once, prompts_per_task = "echo", 3, 10

        def __call__(self, prompt, attempt):
            if refusing in prompt:
                raise ConnectionResetError
            return ChatResponse([prefix, prompt])

    return EchoModel()


def test_batch_model_calls_returns_one_result_per_request(spark, folder):
    def get_expected_outcome(prompt: str | None) -> tuple:
        if not (prompt or "").encode().strip():
            return None, None, "EmptyPrompt", 1
        if len(prompt) > 4_000:
            return None, None, "PromptTooLong", 1
        return (
            f"read {len(prompt)} characters",
            len(prompt) * 3e-6,
            None,
            1 if len(prompt) % 7 else 2,
        )

    responses = queries.batch_model_calls(spark, folder).collect()
    expected = [
        (row["request_id"], *get_expected_outcome(row["prompt"]))
        for row in read_rows(AGENT_REQUESTS, folder)
    ]
    assert_same_rows([row[:-1] for row in responses], expected)
    assert all(row.duration_ms >= 0 for row in responses)


def test_restart_skips_committed_batches(spark, schema, monkeypatch):
    monkeypatch.setattr(model_batch, "WAVE_TASKS_PER_CORE", 1)
    count = 30 * spark.sparkContext.defaultParallelism
    prompts = spark.range(count).selectExpr("id", "string(id) AS prompt")
    original_append = Schema.append

    def append_and_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Schema, "append", append_and_interrupt)
        model_batch.answer_prompts(
            schema, "answers", prompts, "id", make_echo_model("a")
        )
    responses = model_batch.answer_prompts(
        schema, "answers", prompts, "id", make_echo_model("b")
    ).collect()

    assert sorted((row.id, row.response[1:]) for row in responses) == [
        (i, str(i)) for i in range(count)
    ]
    assert (
        count / 6 < sum(row.response.startswith("a") for row in responses) < count / 2
    )


def test_retries_are_limited():
    assert ask(make_echo_model("", refusing="hello"), "hello", NO_WAIT)[:4] == (
        None,
        None,
        "ConnectionResetError",
        3,
    )


def test_store_prompts_include_metrics_and_section_instructions(spark, folder):
    metrics_sql = """
        WITH by_category AS (
            SELECT store_id, category, coalesce(sum(revenue::DECIMAL(18, 2)), 0) AS revenue
            FROM store_sales_monthly GROUP BY ALL
        )
        SELECT store_id, coalesce(sum(revenue), 0)::DOUBLE,
               first(category ORDER BY revenue DESC, category) FILTER (category IS NOT NULL),
               (SELECT count(*) FROM customer_golden_view WHERE home_club_id = store_id),
               (SELECT count(*) FROM customer_golden_view
                WHERE home_club_id = store_id AND DATE '2026-01-31' - last_visit_date > 90)
        FROM stores LEFT JOIN by_category USING (store_id) GROUP BY store_id
    """
    rows = store_insight_prompts(spark, folder).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(metrics_sql, folder).fetchall()
    )
    for row in rows:
        prompt_metrics = json.loads(
            row.prompt[row.prompt.index("{") : row.prompt.rindex("}") + 1]
        )
        assert {**prompt_metrics, "prompt": row.prompt} == row.asDict()
        assert sorted(SECTION_INSTRUCTIONS, key=row.prompt.index) == list(
            SECTION_INSTRUCTIONS
        )


def test_live_store_insights_returns_one_result_per_store(spark, folder):
    outcomes = queries.live_store_insights(spark, folder).select(
        "store_id", "model_used", "error_type"
    )
    assert_same_rows(
        outcomes,
        [(store["store_id"], "stand-in", None) for store in read_rows(STORES, folder)],
    )


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_add_store_insights_is_idempotent_and_retries_failures(
    spark, schema, awkward_folder
):
    schema.starting_from(awkward_folder, SALES, MEMBERS, INSIGHT_LOG)
    stores = STORES.read(spark, awkward_folder)
    original_log = INSIGHT_LOG.read(spark, awkward_folder)
    first_run = add_store_insights(
        schema,
        stores,
        make_echo_model("a", refusing='"store_id":7,'),
        DEFAULT_PERIOD.as_of,
        NO_WAIT,
    )
    assert_same_rows(
        first_run.filter("error_type IS NOT NULL").select("store_id", "attempts"),
        [(7, 3)],
    )
    for prefix in "bc":
        add_store_insights(
            schema, stores, make_echo_model(prefix), DEFAULT_PERIOD.as_of, NO_WAIT
        )

    log = schema.read(INSIGHT_LOG.name)
    assert_same_rows(log.filter("insight_id < 90"), original_log)
    new_rows = log.filter("insight_id >= 90").collect()
    assert sorted(row.insight_id for row in new_rows) == list(
        range(90, 90 + stores.count())
    )
    assert_same_rows(
        [(row.store_id, row.insights[0]) for row in new_rows],
        stores.selectExpr("store_id", "IF(store_id = 7, 'b', 'a')"),
    )


@pytest.mark.parametrize(
    ("failures", "outcome"),
    [
        ([], ("Good month.", 0.5, None, 1)),
        ([429, TimeoutError()], ("Good month.", 0.5, None, 3)),
        ([503, 503, 503], (None, None, "ConnectionError", 3)),
        ([401], (None, None, "HTTPError", 1)),
    ],
)
def test_hosted_model_uses_config_and_retries_transient_errors(
    spark, monkeypatch, failures, outcome
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if len(sent_requests) > len(failures):
            content = [{"text": "Good "}, {"type": "reasoning"}, {"text": "month."}]
            response = {
                "choices": [{"message": {"content": content}}],
                "usage": {"total_tokens": 2},
            }
            return io.StringIO(json.dumps(response))
        failure = failures[len(sent_requests) - 1]
        raise (
            urllib.error.HTTPError(request.full_url, failure, "", {}, None)
            if isinstance(failure, int)
            else failure
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    settings = {
        "endpoint": "https://example.org",
        "name": "wren",
        "tokenVariable": "MODEL_TOKEN",
        "usdPerToken": 0.25,
    }
    with overridden(
        spark, {MODEL_CONF_PREFIX + name: value for name, value in settings.items()}
    ):
        model = get_analyst_model(spark)

    assert ask(model, "How was it?", NO_WAIT)[:4] == outcome
    assert json.loads(sent_requests[0].data) == {
        "model": "wren",
        "messages": [{"role": "user", "content": "How was it?"}],
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert "made-up-token" not in repr(model)


def test_stub_model_is_used_only_when_configured(spark):
    with pytest.raises(ModelNotConfiguredError):
        get_analyst_model(spark)
    with overridden(spark, {f"{MODEL_CONF_PREFIX}name": "stand-in"}):
        assert isinstance(get_analyst_model(spark), StubAnalystModel)


def test_changed_model_or_metrics_appends_new_insights(spark, schema, awkward_folder):
    stores = STORES.read(spark, awkward_folder).filter("store_id IN (1, 2)")
    schema.starting_from(awkward_folder, SALES, MEMBERS)
    add_store_insights(schema, stores, StubAnalystModel(), DEFAULT_PERIOD.as_of)
    add_store_insights(schema, stores, make_echo_model("a"), DEFAULT_PERIOD.as_of)
    schema.append(
        SALES.name,
        make_dataframe(spark, SALES, [(2, DEFAULT_PERIOD.split_date, "Bakery", 12.5)]),
    )
    outcomes = add_store_insights(
        schema, stores, make_echo_model("b"), DEFAULT_PERIOD.as_of
    )

    select_exprs = ("store_id", "left(insights, 1)")
    assert_same_rows(outcomes.selectExpr(*select_exprs), [(1, "a"), (2, "b")])
    logged = schema.read(INSIGHT_LOG.name).selectExpr(*select_exprs)
    assert_same_rows(logged, [(1, "#"), (2, "#"), (1, "a"), (2, "a"), (2, "b")])
