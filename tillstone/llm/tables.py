"""Table definitions for a text corpus."""

from tillstone.sources.tables import Field, Table

DOCUMENTS = Table(
    "documents",
    key=("doc_id",),
    fields=(
        Field("doc_id", "bigint", "Document number"),
        Field("text", "string", "The whole text"),
        Field("lang", "string", "Language code, where known"),
        Field("source", "string", "Collection the text came from"),
        Field("n_chars", "bigint", "Length of the text in code points"),
    ),
)

PAGES = Table(
    "pages",
    key=("page_id",),
    fields=(
        Field("page_id", "bigint", "Page number"),
        Field("url", "string", "Address the page was fetched from"),
        Field("html", "string", "The page as fetched"),
    ),
)

BENCHMARK = Table(
    "benchmark",
    key=("item_id",),
    fields=(
        Field("item_id", "bigint", "Test item number"),
        Field("text", "string", "Text that must stay out of the training data"),
    ),
)

LABELS = Table(
    "labels",
    key=("doc_id",),
    fields=(
        Field("doc_id", "bigint", "Document number"),
        Field("quality", "int", "1 for a text worth training on, else 0"),
        Field("toxic", "int", "1 for an abusive text, else 0"),
    ),
)

CORPUS_TABLES = (DOCUMENTS, PAGES, BENCHMARK, LABELS)
