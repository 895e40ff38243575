"""Input table definitions, with explicit schemas to avoid a schema inference pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import CATEGORIES, spend_column

STREAM_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    comment: str


@dataclass(frozen=True)
class Table:
    """A table stored at ``<folder>/<name>.parquet``, as either a single file or a folder of files.

    ``key`` is the logical primary key. Sources have at-least-once delivery, so duplicates may still occur.
    ``partition_by`` is the partition column used when the table is written to an output schema.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f'{field.name} {field.type} COMMENT "{field.comment}"'
            for field in self.fields
        )

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(folder))

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def read_stream(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table as a stream. A backlog is processed and committed in micro-batches sized to the cluster."""
        max_bytes_per_trigger = (
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        # The file source requires a directory unless the path is a glob pattern, hence the braces.
        pattern = f"{folder}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.ddl)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(pattern)
        )


STORES = Table(
    "stores",
    key=("store_id",),
    fields=(
        Field("store_id", "bigint", "Club number"),
        Field("store_name", "string", "Display name"),
        Field("city", "string", "City"),
        Field("state", "string", "State code"),
        Field("region", "string", "Sales region"),
        Field("opened_date", "date", "First trading day"),
        Field("square_footage", "int", "Floor area in square feet"),
    ),
)

SALES = Table(
    "store_sales_monthly",
    key=("store_id", "month", "category"),
    partition_by="month",
    fields=(
        Field("store_id", "bigint", "Club number"),
        Field("month", "date", "First day of the month of sale"),
        Field("category", "string", "Merchandise category"),
        Field("revenue", "double", "Sales net of returns"),
        Field("transaction_count", "int", "Receipts with a line in the category"),
        Field("units_sold", "int", "Units net of returns"),
    ),
)

MEMBERS = Table(
    "customer_golden_view",
    key=("customer_id",),
    fields=(
        Field("customer_id", "string", "Membership number"),
        Field("first_name", "string", "First name"),
        Field("last_name", "string", "Last name"),
        Field("email", "string", "Email address"),
        Field("phone", "string", "Phone number"),
        Field("home_club_id", "bigint", "Club the member is registered with"),
        Field("membership_tier", "string", "Membership tier"),
        Field("member_since", "date", "Day of joining"),
        Field("lifetime_spend", "double", "Spend net of returns"),
        Field("total_visits", "int", "Number of receipts"),
        Field("avg_basket_size", "double", "Spend per visit"),
        Field("last_visit_date", "date", "Day of the latest visit"),
        *(
            Field(spend_column(category), "double", f"Lifetime spend on {category}")
            for category in CATEGORIES
        ),
    ),
)

RECEIPT_LINES = Table(
    "receipt_lines",
    key=("receipt_id", "line_no"),
    fields=(
        Field("receipt_id", "bigint", "Receipt number"),
        Field("line_no", "int", "Place on the receipt"),
        Field("store_id", "bigint", "Club number"),
        Field("customer_id", "string", "Card shown, if any"),
        Field("sold_at", "timestamp_ntz", "Time at the till"),
        Field("received_at", "timestamp_ntz", "Time first seen centrally"),
        Field("category", "string", "Merchandise category"),
        Field("quantity", "int", "Units, negative for returns"),
        Field("amount", "double", "Line total, negative for returns"),
    ),
)

_UPLOAD_FIELDS = (
    Field("upload_id", "bigint", "The uploaded file"),
    Field("line_no", "int", "Line of the file, 1 being the header"),
    Field("uploaded_at", "timestamp_ntz", "Time of the upload"),
    Field("csv_line", "string", "The line without its line break"),
)
SALES_UPLOAD = Table(
    "sales_upload", key=("upload_id", "line_no"), fields=_UPLOAD_FIELDS
)
MEMBER_UPLOAD = Table(
    "member_upload", key=("upload_id", "line_no"), fields=_UPLOAD_FIELDS
)

INSIGHT_LOG = Table(
    "ai_executive_insights",
    key=("insight_id",),
    fields=(
        Field("insight_id", "bigint", "Entry number"),
        Field(
            "store_id", "bigint", "Club the entry is about, null for the whole chain"
        ),
        Field("report_date", "string", "Reporting date, YYYY-MM-DD"),
        Field("model_used", "string", "Model that wrote the entry"),
        Field("insights", "string", "The commentary, in Markdown"),
        Field("analysis_data_json", "string", "The figures the model was shown"),
        Field("generated_at", "timestamp_ntz", "Time of writing"),
    ),
)

REPORT_DOCUMENTS = Table(
    "report_documents",
    key=("report_id",),
    fields=(
        Field("report_id", "bigint", "Report number"),
        Field(
            "folder", "string", "Absolute folder that relative image targets start from"
        ),
        Field("markdown", "string", "The report"),
    ),
)

REPORT_FILES = Table(
    "report_files",
    key=("path",),
    fields=(
        Field("path", "string", "Absolute path"),
        Field(
            "store_id", "bigint", "Club the file belongs to, null for the whole chain"
        ),
        Field("modified_at", "timestamp_ntz", "Time of the last change"),
        Field("content", "binary", "The bytes, null if unreadable"),
    ),
)

AGENT_REQUESTS = Table(
    "agent_requests",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint", "Request number"),
        Field("session_id", "bigint", "The conversation"),
        Field("requested_at", "timestamp_ntz", "Time of the request"),
        Field("model", "string", "Model asked"),
        Field("prompt", "string", "What the user wrote"),
        Field(
            "failure",
            "struct<kind string, message string, exit_code int, stderr string>",
            "Client error",
        ),
    ),
)

AGENT_MESSAGES = Table(
    "agent_messages",
    key=("request_id", "seq"),
    fields=(
        Field("request_id", "bigint", "Request the message answers"),
        Field("seq", "int", "Order within the request, from 0"),
        Field("emitted_at", "timestamp_ntz", "Time of the message"),
        Field("message_type", "string", "Kind of message"),
        Field(
            "content",
            "array<struct<block_type string, text string, tool_use_id string, tool_name string, tool_input string>>",
            "Content blocks, in order",
        ),
        Field("duration_ms", "bigint", "Duration of the request, on results"),
        Field("total_cost_usd", "double", "Cost of the request, on results"),
        Field("is_error", "boolean", "Whether the request failed, on results"),
    ),
)

HOOK_EVENTS = Table(
    "tool_hook_events",
    key=("event_id",),
    fields=(
        Field("event_id", "bigint", "Event number"),
        Field("request_id", "bigint", "Request during which the hook fired"),
        Field("fired_at", "timestamp_ntz", "Time of the event"),
        Field("hook_event_name", "string", "Kind of event"),
        Field("tool_use_id", "string", "Ties the events of one call together"),
        Field("tool_name", "string", "Tool called"),
        Field("tool_input", "string", "Arguments as a JSON object, before a call"),
        Field("tool_result", "string", "Output, after a call"),
        Field(
            "user_reply", "string", "What the user typed when asked to allow the call"
        ),
    ),
)

ALL_TABLES = (
    STORES,
    SALES,
    MEMBERS,
    RECEIPT_LINES,
    SALES_UPLOAD,
    MEMBER_UPLOAD,
    INSIGHT_LOG,
    REPORT_DOCUMENTS,
    REPORT_FILES,
    AGENT_REQUESTS,
    AGENT_MESSAGES,
    HOOK_EVENTS,
)
