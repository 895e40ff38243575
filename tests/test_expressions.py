"""Fuzz text expressions against Python's standard library parsers. Malformed inputs are synthetic."""

import json
import posixpath
import re
from random import Random

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.business import REPORT_CHARTS
from tillstone.functions.json_fields import json_integer, json_number, parse_object
from tillstone.functions.text import resolve_path
from tillstone.operators.insights.log import extract_chart_comments


def evaluate_expression(spark, texts: list[str], expression: Column) -> dict:
    return dict(
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", expression)
        .collect()
    )


def test_extracts_fields_only_from_valid_json(spark):
    rng = Random(11)
    valid_json = '{"other": {"name": [1, "}"]}, "name": "a \\"\\u00e9\\n", "count": -120, "last": null}'
    noise = [
        "",
        " ",
        "\n",
        ",",
        "}",
        "]",
        "{",
        '"',
        "\\",
        "0",
        ".",
        "e",
        "'",
        "/**/",
        ',"x":1',
        ",{}",
    ]
    texts = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + valid_json,
        f"[{valid_json}]",
        "null",
        "7",
    ]
    for _ in range(3_000):
        offset = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:offset]
            + rng.choice(noise)
            + valid_json[offset + rng.randrange(2) :]
        )

    def parse_expected_fields(text: str) -> tuple:
        try:
            name, count = map(json.loads(text).get, ("name", "count"))
        except (ValueError, AttributeError):
            return None, None, None
        return name, count, count if isinstance(count, int) else None

    parsed = parse_object("text", "name string, count variant")
    fields = F.struct(
        parsed["name"], json_number(parsed["count"]), json_integer(parsed["count"])
    )
    assert evaluate_expression(spark, texts, fields) == {
        text: parse_expected_fields(text) for text in texts
    }


def test_resolve_path_matches_posixpath(spark):
    rng = Random(12)
    segments = ["", ".", "..", "...", "a", "b.png", " ", "é", ".\n"]
    targets = [
        "/".join(rng.choices(segments, k=rng.randrange(1, 7))) for _ in range(2_000)
    ]
    expected = {
        target: "/" + posixpath.normpath(posixpath.join("/x/y", target)).lstrip("/")
        for target in targets
    }
    assert (
        evaluate_expression(spark, targets, resolve_path(F.lit("/x/y"), F.col("text")))
        == expected
    )


def test_extract_chart_comments_matches_python_regex(spark):
    rng = Random(13)
    labels = [
        "**Seasonality:**",
        "**STORE PERFORMANCE x:**",
        "**\u017feasonality:**",
        "**Membership Tier",
        ":**",
    ]
    tokens = [
        "Chart Commentary",
        "**",
        "**b",
        "**\u212a",
        "*",
        ":",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\u2028",
        "up",
    ]
    texts = ["".join(rng.choices([*labels, *tokens], k=14)) for _ in range(3_000)]

    def extract_expected_comment(text: str, keyword: str) -> str | None:
        pattern = rf"(?ais)\*\*{keyword}[^:]*:\*\*\s*(.+?)(?=\*\*[A-Z]|\Z)"
        match = re.search(pattern, text.partition("Chart Commentary")[2])
        return match and " ".join(
            filter(None, match[1].encode().strip().decode().split("\n"))
        )

    expected = {
        text: [extract_expected_comment(text, chart.keyword) for chart in REPORT_CHARTS]
        for text in texts
    }
    assert evaluate_expression(spark, texts, extract_chart_comments("text")) == expected
