"""Generators for small edge-case tables. Each is skewed so that one key has about a third of the rows.

All names, contacts, chat turns, shell commands and malformed texts here are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from tillstone.business import (
    CATEGORIES,
    DEFAULT_PERIOD,
    REPORT_CHARTS,
    TIERS,
    month_start,
)
from tillstone.sources import tables

# Just before daylight saving time starts in New York, when clocks skip an hour.
BASE_TIMESTAMP = datetime(2026, 3, 8, 1, 30)

STORE_IDS = (1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 10, 11, 99, 2**40)
CATEGORY_LABELS = (
    *CATEGORIES[:3],
    "Electronics",
    "Gas Station",
    "grocery",
    "Bakery ",
    "",
    "Épicerie 📦",
    None,
)
AMOUNTS = (
    None,
    0.0,
    0.1,
    0.2,
    -0.3,
    19.99,
    19.99,
    -250.0,
    1234.56,
    30_000.0,
    30_000.01,
    70_000_000.07,
)
TEXTS = (
    None,
    "",
    " \t\x0b\n",
    "plain",
    ' a, "b" \\ ',
    "two\r\nlines\n",
    "\u00a0",
    "é📈" * 40,
    "x" * 100,
    "y" * 101,
)
DAYS_SINCE_VISIT = (-3, 0, 30, 31, 60, 61, 90, 91, 180, 181, 400)
TENURES = (-5, 364, 365, 1094, 1095, 1824, 1825, 3649, 3650)


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list]:
    rng = Random(seed)
    return {
        tables.STORES: _generate_stores(rng),
        tables.SALES: _with_duplicates(rng, _generate_sales(rng)),
        tables.MEMBERS: [
            _generate_member(rng, _format_customer_id(i)) for i in range(230)
        ],
        tables.RECEIPT_LINES: _with_duplicates(rng, _generate_receipt_lines(rng)),
        tables.SALES_UPLOAD: _generate_upload_rows(
            rng, [[s, f"{m:%Y-%m}", *rest] for s, m, *rest in _generate_sales(rng)]
        ),
        tables.MEMBER_UPLOAD: _generate_upload_rows(
            rng,
            [
                _generate_member(rng, _random_upload_customer_id(rng))
                for _ in range(300)
            ],
        ),
        tables.INSIGHT_LOG: _with_duplicates(
            rng, [_generate_insight(rng, i) for i in range(90)]
        ),
        tables.REPORT_DOCUMENTS: [_generate_document(rng, i) for i in range(40)],
        tables.REPORT_FILES: _files(rng),
        tables.AGENT_REQUESTS: [_generate_request(rng, i) for i in range(120)],
        tables.AGENT_MESSAGES: _with_duplicates(rng, _generate_messages(rng)),
        tables.HOOK_EVENTS: _with_duplicates(
            rng, [_generate_hook_event(rng, i) for i in range(700)]
        ),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    return rng.sample(all_rows, len(all_rows))


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.12 else value


def _skewed_key(rng: Random, num_keys: int) -> int:
    return 0 if rng.random() < 0.35 else rng.randrange(num_keys)


def _format_customer_id(number: int) -> str:
    return f"M-{number:07d}"


def _random_upload_customer_id(rng: Random) -> str | None:
    return rng.choice(
        [
            None,
            None,
            _format_customer_id(1),
            _format_customer_id(rng.randrange(260)),
            "M-9999990",
            "M-" + "9" * 19,
            "m-1",
        ]
    )


def _random_timestamp(rng: Random) -> datetime:
    minutes = rng.choice([0, 0, 10, 25, 35, 45, 95])
    microseconds = rng.choice([0, 0, 1, 1500])
    return BASE_TIMESTAMP + timedelta(minutes=minutes, microseconds=microseconds)


def _generate_stores(rng: Random) -> list:
    regions = ("Northeast", "Northeast", "Mid-Atlantic", "Midwest", "northeast", None)
    return [
        (
            store_id,
            f"Club {store_id}",
            None,
            None,
            rng.choice(regions),
            None,
            rng.choice([None, 0, 90_000, 120_000]),
        )
        for store_id in (*range(1, 60), 2**40)
    ]


def _generate_sales(rng: Random) -> list:
    counts = (None, 0, -1, 7, 2**31 - 1)
    rows = [
        (
            rng.choice([*STORE_IDS, rng.randrange(12, 30)]),
            month_start(
                date(2024, 8, 1), rng.choice([0, 1, 4, 5, 8, 9, 12, 13, 15, 16, 17])
            ),
            rng.choice(CATEGORY_LABELS),
            rng.choice(AMOUNTS),
            rng.choice(counts),
            rng.choice(counts),
        )
        for _ in range(400)
    ]
    tied_rows = [
        (store_id, date(2025, 5, 1), "Grocery", 5.0 if store_id < 52 else None, 0, 1)
        for store_id in range(30, 55)
    ]
    return rows + tied_rows


def _generate_member(rng: Random, customer_id: str | None) -> list:
    def random_date(days_ago: tuple[int, ...]) -> object:
        return _maybe_null(
            rng, DEFAULT_PERIOD.as_of - timedelta(days=rng.choice(days_ago))
        )

    contact_id = rng.randrange(150)
    emails = [
        None,
        "",
        " ",
        f"p{contact_id}@example.org",
        f" P{contact_id}@EXAMPLE.org",
        f"É{contact_id}",
        str(contact_id),
    ]
    return [
        customer_id,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        rng.choice(emails),
        rng.choice(
            [
                None,
                "n/a",
                "555-0100",
                "(555) 0100",
                str(rng.randrange(150)),
                f"+{contact_id + 1}",
            ]
        ),
        _maybe_null(rng, rng.choice(STORE_IDS)),
        rng.choice([*TIERS, "Club ", None]),
        random_date(TENURES),
        rng.choice(
            [*AMOUNTS, 45_000.0, 45_000.0, 45_000.0, rng.randrange(10**7) / 100]
        ),
        rng.choice([None, 0, -4, 12, 2**31 - 1]),
        rng.choice(AMOUNTS),
        random_date(DAYS_SINCE_VISIT),
        *(
            rng.choices(AMOUNTS, k=len(CATEGORIES))
            if rng.random() < 0.9
            else [None] * len(CATEGORIES)
        ),
    ]


def _generate_receipt_lines(rng: Random) -> list:
    sale_dates = [
        date(2026, *month_day)
        for month_day in ((1, 31), (2, 1), (5, 1), (5, 2), (7, 31), (8, 1), (3, 7))
    ]
    lines = []
    for line_number in range(500):
        sold_at = datetime.combine(
            rng.choice(sale_dates), rng.choice([datetime.min, datetime.max]).time()
        )
        delay = timedelta(
            hours=rng.choice([0, 24, 960]), microseconds=rng.choice([0, 1])
        )
        customer_id = _maybe_null(
            rng, rng.choice([_format_customer_id(_skewed_key(rng, 260))] * 20 + [""])
        )
        item_fields = (
            rng.choice(CATEGORY_LABELS),
            rng.choice([None, 0, -5, 3, 2**31 - 1]),
            rng.choice(AMOUNTS),
        )
        lines.append(
            (
                _skewed_key(rng, 80),
                line_number,
                rng.choice(STORE_IDS),
                customer_id,
                sold_at,
                sold_at + delay,
                *item_fields,
            )
        )
    return lines


def _generate_upload_rows(rng: Random, records: list[list]) -> list:
    invalid_numbers = (
        "",
        " 7",
        "+7",
        "1e3",
        "7.",
        "NaN",
        "٧",
        "1,000",
        "2147483648",
        "9" * 400,
    )
    invalid_values = (*invalid_numbers, "2025-13", "2025-02-30", "2025-2-3")

    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.1
            else text
        )

    def generate_csv_line(record: list) -> str | None:
        if rng.random() < 0.3:
            record[rng.randrange(len(record))] = rng.choice(invalid_values)
        line = ",".join(map(format_csv_field, record))
        return rng.choice(
            [line] * 20
            + [None, "", line + ",", ",".join(map(format_csv_field, record[1:]))]
        )

    rows = []
    for i, record in enumerate(records):
        upload_id = _skewed_key(rng, 6)
        rows.append(
            (
                upload_id,
                i + 1,
                BASE_TIMESTAMP - timedelta(days=upload_id // 2),
                generate_csv_line(record),
            )
        )
    return rows


def _generate_insight(rng: Random, insight_id: int) -> tuple:
    commentaries = (
        " Up.\n",
        "\n\n Two\n\nlines\r\n",
        " A **bold** word.\n",
        " Up **5%**.\n",
        " \n",
        "",
        " é\u00a0\x0b",
    )
    labels = [
        rng.choice(
            [
                f"**{chart.title}:**",
                f"**{chart.keyword.upper()} (all\nclubs):**",
                f"**{chart.title}**:",
            ]
        )
        for chart in rng.choices(REPORT_CHARTS, k=8)
    ]
    heading = rng.choice(
        ["### Chart Commentary\n"] * 5
        + ["chart commentary", "Chart Commentary Chart Commentary"]
    )
    text = (
        "**Seasonality:** too early <b>\n"
        + heading
        + "".join(label + rng.choice(commentaries) for label in labels)
    )

    revenue = rng.choice(["12.5", "7", "1e3", '"12.5"', "null", "true", "[1]"])
    at_risk = rng.choice(
        [str(insight_id), str(insight_id), "-2", "8.5", '"8"', "null", "9" * 25]
    )
    payload = f'{{"executive_summary": {{"total_revenue": {revenue}, "at_risk_customers": {at_risk}}}, "more": [1]}}'
    invalid_payloads = [
        None,
        "",
        payload[:-3],
        payload + " x",
        payload.upper(),
        f"[{payload}]",
        '{"executive_summary": 3}',
    ]
    store_id = rng.choice([None] * 5 + list(STORE_IDS))
    metrics_json = rng.choice([payload] * 12 + invalid_payloads)
    return (
        insight_id,
        store_id,
        "2026-01-31",
        _maybe_null(rng, "model-a"),
        _maybe_null(rng, text),
        metrics_json,
        _random_timestamp(rng),
    )


def _generate_document(rng: Random, doc_id: int) -> tuple:
    fragments = (
        *["![logo](/reports/logo.png)"] * 5,
        "![](../logo.png)",
        "![a $1 \\](.//01_monthly_revenue.png)",
        "![up](../../../reports/./empty.png/)",
        "![root](/..)",
        '![titled](logo.png "Title")',
        "![two\nlines](https://example.org/a.png)",
        "![](/reports/unreadable.png)",
        "![é](/reports/café 1.png)",
        "[link](logo.png)",
        "![]()",
        "![open",
        "\n\n# Heading\n",
        " text ",
    )
    markdown = "".join(rng.choices(fragments, k=rng.choice([0, 1, 4, 12])))
    return (
        doc_id,
        rng.choice(["/reports", "/reports/1", "/elsewhere"]),
        _maybe_null(rng, markdown),
    )


def _files(rng: Random) -> list:
    charts = [
        (
            f"{folder}/{chart.file}",
            store_id,
            BASE_TIMESTAMP,
            _maybe_null(rng, rng.randbytes(rng.choice([0, 1, 200]))),
        )
        for folder, store_id in (
            ("/reports", None),
            ("/reports/1", 1),
            ("/old/1", 1),
            ("/reports/2", 2),
            ("/x", 99),
        )
        for chart in rng.sample(REPORT_CHARTS, 5)
    ]
    other_images = {
        "logo.png": b"logo" * 30,
        "empty.png": b"",
        "unreadable.png": None,
        "café 1.png": b"1",
        "A.PNG": b"2",
    }
    path_edge_cases = [
        ("07_seasonality.png", 3, BASE_TIMESTAMP, b"3"),
        ("/x07_seasonality.png", 3, BASE_TIMESTAMP, b"4"),
    ]
    text_files = [
        (f"/reports/{i}.txt", None, BASE_TIMESTAMP, b"note") for i in range(20)
    ]
    return (
        charts
        + path_edge_cases
        + text_files
        + [
            (f"/reports/{name}", None, BASE_TIMESTAMP, content)
            for name, content in other_images.items()
        ]
    )


def _generate_request(rng: Random, request_id: int) -> tuple:
    error_type = rng.choice(["ProcessError", "ProcessError", "CLINotFoundError", None])
    error = (
        error_type,
        _maybe_null(rng, "it broke"),
        rng.choice([None, 0, 2]),
        rng.choice([None, "oops"]),
    )
    prompt = rng.choice([*TEXTS, "seven 7", "z" * 4_000, "z" * 4_001])
    model = rng.choice(["model-a", "model-b", None])
    return (
        request_id,
        _skewed_key(rng, 25),
        _random_timestamp(rng),
        model,
        prompt,
        error if rng.random() < 0.3 else None,
    )


def _generate_messages(rng: Random) -> list:
    message_types = ("AssistantMessage",) * 4 + (
        "UserMessage",
        "SystemMessage",
        "assistantmessage",
        None,
    )
    block_types = (
        "TextBlock",
        "TextBlock",
        "ToolUseBlock",
        "ThinkingBlock",
        "ToolResultBlock",
        "textblock",
        None,
    )

    def generate_block() -> object:
        tool_call = (
            None,
            rng.choice(["Bash", "Read", None]),
            _maybe_null(rng, f'{{"n": {rng.randrange(99)}}}'),
        )
        return _maybe_null(
            rng, (rng.choice(block_types), rng.choice(TEXTS[:7]), *tool_call)
        )

    def generate_message(request_id: int, seq: int, message_type: str | None) -> tuple:
        content = _maybe_null(rng, [generate_block() for _ in range(rng.randrange(4))])
        result = (rng.randrange(5_000), rng.randrange(999) / 1e5, rng.random() < 0.3)
        return (
            request_id,
            seq,
            _random_timestamp(rng),
            message_type,
            content,
            *(_maybe_null(rng, value) for value in result),
        )

    rows = [
        generate_message(
            0,
            seq,
            "ResultMessage" if seq in (2_090, 3_100) else rng.choice(message_types),
        )
        for seq in range(3_120)
    ]
    for request_id in range(5, 130):
        for seq in range(rng.choice([-1, 0, 0, 0]), rng.randrange(9)):
            if rng.random() < 0.93:
                rows.append(
                    generate_message(
                        request_id,
                        seq,
                        rng.choice([*message_types, "ResultMessage", "ResultMessage"]),
                    )
                )
    return rows


def _generate_hook_event(rng: Random, event_id: int) -> tuple:
    tools = ("Read", "Grep", "Write", "Edit", "bash", None, *["Bash"] * 5)
    secure_tools = [
        f"mcp__secure_tools__{name}"
        for name in ("database_query", "file_manager", "send_notification")
    ]
    tool_inputs = (
        None,
        "",
        '{"command": "ls", "note": "sudo"}',
        '{"command": "mkfs; pseudo; visudo", "file_path": "/a \\"b\\""}',
        ' {"command": "rm \\u002drf x > /dev/null"} ',
        '{"command": "rm  -rf x >/dev/null", "file_path": null}',
        '{"Command": "sudo", "inner": {"command": "sudo"}}',
        '{"command": "sudo", "file_path": "cut',
        '{"command": "sudo"} trailing',
        "{'command': 'sudo'}",
        '[{"command": "sudo"}]',
    )
    return (
        event_id,
        _skewed_key(rng, 125),
        _random_timestamp(rng),
        rng.choice(
            [
                "PreToolUse",
                "PreToolUse",
                "PostToolUse",
                "PostToolUse",
                "Stop",
                "pretooluse",
            ]
        ),
        rng.choice([None, "a", "a", "b", f"call {event_id % 40}"]),
        rng.choice([*tools, *secure_tools]),
        rng.choice(tool_inputs),
        rng.choice([*TEXTS, "w" * 81]),
        rng.choice(
            [
                None,
                "",
                "y",
                " YeS\n",
                "\x0by",
                "yes please",
                "y\u00a0",
                "CONFIRM ",
                "confirm",
                "n",
            ]
        ),
    )
