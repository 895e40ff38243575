"""Prompts for LLM commentary on chain-level or store-level metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import CHART_SECTION, REPORT_CHARTS
from tillstone.functions.json_fields import to_json_object
from tillstone.functions.money import total, sum_or_zero
from tillstone.operators.members.value import members_per_store

# Commentary section headings, in output order, mapped to their instructions.
SECTION_INSTRUCTIONS = {
    "Executive Summary": "the state of the business in a short paragraph",
    "Key Performance Highlights": "up to five things that go well",
    "Areas of Concern": "up to five things that do not",
    "Immediate Action Items": "three steps for the coming month, each with the gain to expect",
    "Strategic Recommendations": "three projects for the coming quarter",
    "Risk Assessment": "how exposed we are to lapsing members and to a few big spenders",
    CHART_SECTION: "a sentence or two per chart, each on a line that opens with its bold label as given here",
}

_RESPONSE_INSTRUCTIONS = "\n".join(
    [
        "Answer in Markdown, back every claim with a figure from above, and use these headings in this order:",
        *(
            f"{number}. {title}: {text}."
            for number, (title, text) in enumerate(SECTION_INSTRUCTIONS.items(), 1)
        ),
        *(f"**{chart.title}:**" for chart in REPORT_CHARTS),
    ]
)


def build_analyst_prompt(subject: str, metrics_json: Column | str) -> Column:
    """Build a prompt that presents the metrics for ``subject`` as JSON and requests the seven commentary sections."""
    intro = (
        f"You are briefing the management of {subject}. These are its current figures:"
    )
    return F.concat_ws(
        "\n\n", F.lit(intro), metrics_json, F.lit(_RESPONSE_INSTRUCTIONS)
    )


def store_insight_prompts(
    stores: DataFrame, sales: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return each known store's revenue, top category, member and at-risk counts, and a prompt built from them."""
    category_sort_key = F.expr(
        "IF(category IS NULL, NULL, struct(0 - revenue, category))"
    )
    store_sales = (
        sales.groupBy("store_id", "category")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .groupBy("store_id")
        .agg(
            total("revenue").alias("total_revenue"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    metrics = (
        stores.join(store_sales, "store_id", "left")
        .join(members_per_store(members, as_of), "store_id", "left")
        .select(
            "store_id", "total_revenue", "top_category", "members", "at_risk_members"
        )
        .fillna(0, ["total_revenue", "members", "at_risk_members"])
    )
    return metrics.withColumn(
        "prompt",
        build_analyst_prompt(
            "a membership warehouse club", to_json_object(*metrics.columns)
        ),
    )
